-- uses: report_texts, report_selection, report_lines, report_cells, report_monthly_values
SELECT file_path, 4 AS line_no, 'no_header' AS reason
FROM report_selection JOIN report_texts USING (file_path)
WHERE metric <> 'population' AND coalesce(lines[4], '') = ''
UNION
SELECT file_path, line_no, 'unknown_month'
FROM (SELECT *, trim(unnest(cells), e' \t') AS heading FROM report_lines WHERE line_no = 4)
WHERE chosen AND metric <> 'population' AND regexp_full_match(heading, '[0-9]{4}/\pL{3}')
  AND heading[6:] NOT IN ('Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun',
                          'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez')
UNION
SELECT file_path, line_no, 'too_many_cells'
FROM report_lines
WHERE chosen AND metric <> 'population' AND len(cells) > len(header)
UNION
SELECT file_path, line_no, 'bad_number'
FROM report_cells
WHERE chosen AND kept AND metric_value IS NULL AND cell NOT IN ('-', '')
UNION
(SELECT file_path, line_no, 'conflict'
 FROM report_monthly_values
 WHERE metric_value IS NOT NULL
 QUALIFY count(DISTINCT metric_value)
     OVER (PARTITION BY metric, entity_id, entity_name, period) > 1)
