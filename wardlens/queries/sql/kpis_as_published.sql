-- uses: known_releases
WITH standing AS (
    FROM (SELECT *, make_date(2026, unnest(range(1, 13)), 1) AS as_of FROM known_releases)
    WHERE metric IN ('admissions', 'bed_days', 'amount') AND published_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, entity_id, period, metric ORDER BY published_at DESC, release_id DESC
    ) = 1
)
SELECT as_of, period, count(DISTINCT entity_id) AS entities,
       (sum(metric_value) FILTER (metric = 'admissions'))::DOUBLE AS admissions,
       (sum(metric_value) FILTER (metric = 'bed_days'))::DOUBLE AS bed_days,
       (sum(metric_value) FILTER (metric = 'amount'))::DECIMAL(28, 2) AS amount,
       bed_days / nullif(admissions, 0) AS avg_stay,
       amount::DOUBLE / nullif(admissions, 0) AS avg_cost
FROM standing
GROUP BY as_of, period
