-- uses: newest_editions
SELECT state_code, period, count(DISTINCT entity_id) AS entities,
       (sum(metric_value) FILTER (metric = 'admissions'))::DOUBLE AS admissions,
       (sum(metric_value) FILTER (metric = 'bed_days'))::DOUBLE AS bed_days,
       (sum(metric_value) FILTER (metric = 'amount'))::DECIMAL(28, 2) AS amount,
       coalesce(sum(metric_value) FILTER (metric IN ('ward_public', 'icu_public')), 0)::DOUBLE
           AS beds_public,
       100 * bed_days / nullif(beds_public * day(last_day((period || '-01')::DATE)), 0)
           AS occupancy_pct,
       bed_days / nullif(admissions, 0) AS avg_stay,
       amount::DOUBLE / nullif(admissions, 0) AS avg_cost
FROM newest_editions
GROUP BY state_code, period
