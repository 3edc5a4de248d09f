-- uses: report_catalog, metric_names
WITH expected AS (
    SELECT batch, unnest((SELECT list(metric) || ['population'] FROM metric_names)) AS metric
    FROM (SELECT DISTINCT split_part(file_path, '/', 1) AS batch FROM report_files)
)
SELECT batch, metric, metric NOT IN ('stays', 'published_avg_stay') AS required
FROM (FROM expected EXCEPT SELECT split_part(file_path, '/', 1), metric FROM report_catalog)
