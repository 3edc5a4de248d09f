-- uses: report_catalog, report_selection, report_monthly_values, report_population_values
WITH seen AS (
    SELECT file_path, if(modified_at < TIMESTAMP '2026-09-01', 1, 2) AS first_run, metric
    FROM report_files LEFT JOIN report_catalog USING (file_path)
),
stored AS (
    SELECT file_path, count(*) AS stored_rows
    FROM (SELECT file_path FROM report_monthly_values
          UNION ALL SELECT file_path FROM report_population_values)
    GROUP BY file_path
)
SELECT file_path, first_run, metric,
       CASE WHEN metric IS NULL THEN 'ignored'
            WHEN file_path IN (SELECT file_path FROM report_selection) THEN 'current'
            WHEN first_run = 1 AND row_number() OVER rivals = 1 THEN 'replaced'
            ELSE 'superseded' END AS status,
       coalesce(stored_rows, 0) AS stored_rows
FROM seen LEFT JOIN stored USING (file_path)
WINDOW rivals AS (
    PARTITION BY split_part(file_path, '/', 1), metric, first_run
    ORDER BY string_split(file_path, '/') DESC
)
