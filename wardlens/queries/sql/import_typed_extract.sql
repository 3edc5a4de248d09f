-- uses: dashboard_extract
SELECT entity_id::VARCHAR AS entity_id, period, nullif(entity_name, '') AS entity_name,
       nullif(entity_abbr, '') AS entity_abbr, region, cluster_name, period_date, closed_year,
       suspect, admissions::BIGINT AS admissions, bed_days::BIGINT AS bed_days,
       deaths::BIGINT AS deaths, amount, beds_public::BIGINT AS beds_public, days_in_month,
       population, occupancy_pct, beds_per_1k
FROM dashboard_extract
