-- The lines of every recognised report from the header on, as unquoted cells.
-- uses: report_texts, report_catalog, report_selection
WITH numbered AS (
    SELECT file_path, metric, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM report_texts JOIN report_catalog USING (file_path)
    WHERE metric IS NOT NULL
),
divided AS (
    SELECT *,
           [if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)
            FOR c IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS cells
    FROM numbered
    WHERE line_no >= 4
)
SELECT *,
       file_path IN (SELECT file_path FROM report_selection) AS chosen,
       first(cells) OVER (PARTITION BY file_path ORDER BY line_no) AS header
FROM divided
