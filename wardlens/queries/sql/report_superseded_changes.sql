-- uses: report_catalog, report_selection, report_cells
WITH pairs AS (
    SELECT c.file_path, s.file_path AS chosen_path, c.metric
    FROM report_catalog c
    JOIN report_selection s ON s.metric = c.metric AND s.batch = split_part(c.file_path, '/', 1)
    WHERE c.metric <> 'population' AND c.file_path <> s.file_path
),
figures AS (
    SELECT file_path AS source, entity_id, period, max(metric_value) AS figure
    FROM report_cells
    WHERE kept
    GROUP BY ALL
),
compared AS (
    SELECT file_path,
           CASE WHEN was.source IS NULL THEN 'added'
                WHEN now.source IS NULL THEN 'dropped'
                WHEN was.figure IS DISTINCT FROM now.figure THEN 'changed'
                ELSE 'unchanged' END AS fate
    FROM (FROM pairs JOIN figures ON source = file_path) was
    FULL JOIN (FROM pairs JOIN figures ON source = chosen_path) now
    USING (file_path, entity_id, period)
)
SELECT file_path, chosen_path, metric,
       count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'dropped') AS dropped,
       count(*) FILTER (fate = 'changed') AS changed,
       count(*) FILTER (fate = 'unchanged') AS unchanged
FROM pairs LEFT JOIN compared USING (file_path)
GROUP BY ALL
