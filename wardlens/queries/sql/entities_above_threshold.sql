-- uses: dashboard_rows
WITH names AS (
    SELECT coalesce(r.region, '(all)') AS region, coalesce(r.cluster_name, '(all)') AS cluster_name,
           100 * sum(bed_days) / nullif(sum(capacity), 0) AS occupancy_pct
    FROM dashboard_rows r
    WHERE closed_year
    GROUP BY entity_name, CUBE (r.region, r.cluster_name)
)
SELECT region, cluster_name, count(*) AS entities, count(*) FILTER (occupancy_pct > 60) AS above_60
FROM names
GROUP BY ALL
