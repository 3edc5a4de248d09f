-- uses: dashboard_rows
SELECT coalesce(r.closed_year::VARCHAR, '(all)') AS closed_year,
       coalesce(r.region, '(all)') AS region,
       coalesce(r.cluster_name, '(all)') AS cluster_name,
       sum(admissions) AS admissions,
       sum(bed_days) AS bed_days,
       sum(amount)::DECIMAL(28, 2) AS amount,
       sum(deaths) AS deaths,
       avg(beds_public) AS avg_beds,
       100 * sum(bed_days) / nullif(sum(capacity), 0) AS occupancy_pct,
       sum(bed_days) / nullif(sum(admissions), 0) AS avg_stay,
       sum(amount)::DOUBLE / nullif(sum(admissions), 0) AS avg_cost,
       100 * sum(deaths) / nullif(sum(admissions), 0) AS mortality_pct,
       1000 * avg(beds_public) / nullif(avg(population), 0) AS beds_per_1k
FROM dashboard_rows r
GROUP BY CUBE (r.closed_year, r.region, r.cluster_name)
HAVING count(*) > 0
