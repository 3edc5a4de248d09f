-- uses: known_releases
WITH editions AS (
    FROM known_releases
    QUALIFY release_id = max(release_id) OVER (PARTITION BY entity_id, period, metric, published_at)
),
changes AS (
    FROM editions
    WINDOW timeline AS (PARTITION BY entity_id, period, metric ORDER BY published_at)
    QUALIFY row_number() OVER timeline = 1
         OR metric_value IS DISTINCT FROM lag(metric_value) OVER timeline
)
SELECT entity_id, period, metric, (row_number() OVER timeline)::INT AS version, release_id,
       metric_value, published_at AS valid_from, lead(published_at) OVER timeline AS valid_to,
       (metric_value::DECIMAL(20, 2) - lag(metric_value) OVER timeline)::DECIMAL(19, 2)
           AS revised_by
FROM changes
WINDOW timeline AS (PARTITION BY entity_id, period, metric ORDER BY published_at)
