WITH paged AS (
    SELECT cluster_name, entity_name,
           (row_number() OVER (ORDER BY cluster_name, entity_name) - 1) // 1000 + 1 AS page
    FROM annual_sheet JOIN cluster_labels USING (entity_id)
    WHERE cluster_name IS NOT NULL AND entity_name IS NOT NULL
)
SELECT cluster_name, page, count(*) AS entities,
       string_agg(entity_name, ', ' ORDER BY entity_name) AS members
FROM paged
GROUP BY cluster_name, page
