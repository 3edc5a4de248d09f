-- uses: annual_indicators
WITH figures AS (
    UNPIVOT annual_indicators
    ON occupancy_pct, avg_cost, beds_per_1k INTO NAME indicator VALUE figure
)
SELECT indicator, count(figure) AS row_count,
       min(figure) AS min_value,
       first(entity_id ORDER BY figure, entity_id, entity_name) AS min_entity_id,
       first(entity_name ORDER BY figure, entity_id, entity_name) AS min_entity_name,
       max(figure) AS max_value,
       first(entity_id ORDER BY figure DESC, entity_id, entity_name) AS max_entity_id,
       first(entity_name ORDER BY figure DESC, entity_id, entity_name) AS max_entity_name
FROM (VALUES ('occupancy_pct'), ('avg_cost'), ('beds_per_1k')) wanted(indicator)
LEFT JOIN figures USING (indicator)
GROUP BY indicator
