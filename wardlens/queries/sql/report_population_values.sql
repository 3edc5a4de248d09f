-- uses: report_lines
WITH placed AS (
    SELECT *, generate_subscripts(header, 1) AS place
    FROM report_lines
    WHERE chosen AND metric = 'population' AND line_no > 4 AND len(cells) <= len(header)
      AND regexp_full_match(cells[1], '[0-9]{10}')
),
cleaned AS (
    SELECT *, trim(header[place], e' \t') AS heading,
           regexp_replace(cells[place], '[^0-9]', '', 'g') AS digits
    FROM placed
)
SELECT file_path, line_no, try_cast(heading AS INT) AS ref_year,
       try_cast(cells[1] AS BIGINT) AS entity_id, try_cast(digits AS BIGINT) AS population
FROM cleaned
WHERE regexp_full_match(heading, '[0-9]{4}') AND length(digits) BETWEEN 1 AND 18
