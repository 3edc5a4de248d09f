-- uses: dashboard_rows
SELECT entity_abbr, cluster_name,
       1000 * avg(beds_public) / nullif(avg(population), 0) AS beds_per_1k,
       100 * sum(bed_days) / nullif(sum(capacity), 0) AS occupancy_pct
FROM dashboard_rows
WHERE closed_year
GROUP BY ALL
