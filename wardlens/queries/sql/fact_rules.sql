-- Flags, bed totals and indicators for `months`, which have a population and a length.
SELECT *,
       admissions / nullif(median(admissions) OVER (PARTITION BY entity_id), 0) AS median_ratio,
       admissions IS NULL OR coalesce(median_ratio < 0.6::DOUBLE, false) AS suspect,
       coalesce(ward_public, 0) + coalesce(icu_public, 0) AS beds_public,
       coalesce(ward_all, 0) + coalesce(icu_all, 0) AS beds_all,
       100 * bed_days / nullif(beds_public * days_in_month, 0) AS occupancy_pct,
       bed_days / nullif(admissions, 0) AS avg_stay,
       amount::DOUBLE / nullif(admissions, 0) AS avg_cost,
       100 * deaths / nullif(admissions, 0) AS mortality_pct,
       1000 * beds_public / nullif(population, 0) AS beds_per_1k,
       1000 * admissions / nullif(population, 0) AS admissions_per_1k,
       admissions / nullif(beds_public, 0) AS admissions_per_bed,
       100 * beds_public / nullif(beds_all, 0) AS public_share_pct,
       100 * icu_public / nullif(beds_public, 0) AS icu_share_pct
FROM months
