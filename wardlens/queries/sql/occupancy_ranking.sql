-- uses: dashboard_extract
SELECT entity_id, row_number() OVER (ORDER BY occupancy DESC NULLS LAST, entity_id) AS position,
       entity_abbr, cluster_name, occupancy AS occupancy_pct
FROM (
    SELECT entity_id, entity_abbr, cluster_name,
           100 * sum(bed_days) / nullif(sum(beds_public * days_in_month), 0) AS occupancy
    FROM dashboard_extract
    WHERE closed_year
    GROUP BY ALL
)
