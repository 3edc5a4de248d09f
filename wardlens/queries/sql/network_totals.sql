-- Annual rows added up per region and, where is_nation holds, over all of them.
-- uses: located_annual
SELECT *,
       100 * bed_days / nullif(beds_public * days_in_period, 0) AS occupancy_pct,
       bed_days / nullif(admissions, 0) AS avg_stay,
       amount::DOUBLE / nullif(admissions, 0) AS avg_cost,
       100 * deaths / nullif(admissions, 0) AS mortality_pct,
       1000 * beds_public / nullif(population, 0) AS beds_per_1k
FROM (
    SELECT grouping(region) = 1 AS is_nation, region,
           count(DISTINCT entity_id) AS entities,
           coalesce(sum(admissions), 0) AS admissions,
           coalesce(sum(bed_days), 0) AS bed_days,
           coalesce(sum(amount), 0) AS amount,
           coalesce(sum(deaths), 0) AS deaths,
           coalesce(sum(beds_public), 0) AS beds_public,
           coalesce(sum(beds_all), 0) AS beds_all,
           coalesce(sum(population), 0)::BIGINT AS population,
           max(days_in_period) AS days_in_period
    FROM located_annual
    GROUP BY ROLLUP (region)
)
