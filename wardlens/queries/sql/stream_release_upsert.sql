-- uses: newest_editions
SELECT entity_id, period, metric, release_id, metric_value, published_at FROM newest_editions
