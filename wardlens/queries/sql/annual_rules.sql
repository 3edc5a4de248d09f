-- Every year of the monthly `fact`, from its valid months.
SELECT *,
       100 * bed_days / nullif(beds_public * days_in_period, 0) AS occupancy_pct,
       bed_days / nullif(admissions, 0) AS avg_stay,
       amount::DOUBLE / nullif(admissions, 0) AS avg_cost,
       100 * deaths / nullif(admissions, 0) AS mortality_pct,
       1000 * beds_public / nullif(population, 0) AS beds_per_1k,
       1000 * admissions / nullif(population, 0) AS admissions_per_1k,
       admissions / nullif(beds_public, 0) AS admissions_per_bed,
       100 * beds_public / nullif(beds_all, 0) AS public_share_pct,
       100 * icu_public / nullif(beds_public, 0) AS icu_share_pct
FROM (
    SELECT ref_year, entity_id, entity_name,
           count(DISTINCT ref_month) AS valid_months,
           coalesce(sum(admissions), 0) AS admissions,
           coalesce(sum(bed_days), 0) AS bed_days,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           coalesce(sum(deaths), 0) AS deaths,
           avg(beds_public) AS beds_public,
           avg(icu_public) AS icu_public,
           avg(beds_all) AS beds_all,
           sum(days_in_month)::BIGINT AS days_in_period,
           max(population) AS population
    FROM fact
    WHERE NOT suspect
    GROUP BY ref_year, entity_id, entity_name
)
