-- uses: dashboard_rows
SELECT entity_name, cluster_name,
       100 * sum(bed_days) / nullif(sum(capacity), 0) AS occupancy_pct,
       sum(bed_days) / nullif(sum(admissions), 0) AS avg_stay,
       sum(amount)::DOUBLE / nullif(sum(admissions), 0) AS avg_cost,
       1000 * avg(beds_public) / nullif(avg(population), 0) AS beds_per_1k
FROM dashboard_rows
WHERE closed_year
GROUP BY ALL
