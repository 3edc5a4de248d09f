-- Each cell that stands under a month in a line that is not too long.
-- uses: report_lines
WITH placed AS (
    SELECT *, generate_subscripts(header, 1) AS place
    FROM report_lines
    WHERE metric <> 'population' AND line_no > 4 AND len(cells) <= len(header)
),
trimmed AS (
    SELECT file_path, metric, chosen, line_no,
           trim(cells[1], e' \t') AS label,
           trim(header[place], e' \t') AS heading,
           trim(coalesce(cells[place], ''), e' \t') AS cell,
           list_position(['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun',
                          'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'], heading[6:]) AS month_no
    FROM placed
)
SELECT file_path, metric, chosen, line_no, label, cell,
       heading[1:4] || '-' || lpad(month_no::VARCHAR, 2, '0') AS period,
       regexp_matches(label, '^[0-9]{10}[ \t]') AS coded,
       coded AND NOT starts_with(label, '00') AS kept,
       try_cast(label[1:10] AS BIGINT) AS entity_id,
       trim(label[11:], e' \t') AS entity_name,
       if(regexp_full_match(cell, '[+-]?[0-9]+([.,][0-9]+)?'), replace(cell, ',', '.'), NULL)
           AS digits,
       digits::DOUBLE AS metric_value
FROM trimmed
WHERE regexp_matches(heading, '^[0-9]{4}/') AND month_no IS NOT NULL
