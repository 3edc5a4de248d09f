SELECT cluster_name, count(*) AS entities,
       string_agg(entity_name, ', ' ORDER BY entity_name) AS members
FROM annual_sheet JOIN cluster_labels USING (entity_id)
WHERE cluster_name IS NOT NULL AND entity_name IS NOT NULL
GROUP BY cluster_name
