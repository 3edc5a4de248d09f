-- Each month of the feed, with the figures in force as a map from metric to value.
-- uses: newest_editions
SELECT entity_id, ref_year, ref_month,
       arg_max(entity_name, release_id) AS feed_name, arg_max(state_code, release_id) AS feed_state,
       map_from_entries(list((metric, metric_value))) AS sent
FROM newest_editions
GROUP BY ALL
