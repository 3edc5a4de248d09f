-- uses: dashboard_rows
WITH selected AS (
    SELECT 'default' AS selection, * FROM dashboard_rows WHERE closed_year
    UNION ALL SELECT 'all_years', * FROM dashboard_rows
    UNION ALL SELECT 'region', * FROM dashboard_rows WHERE closed_year AND region = 'Sudeste'
    UNION ALL SELECT 'region_and_cluster', * FROM dashboard_rows
    WHERE closed_year AND region = 'Sudeste' AND cluster_name = 'Alta pressão'
)
SELECT selection, sum(admissions) AS admissions,
       100 * sum(bed_days) / nullif(sum(capacity), 0) AS occupancy_pct,
       sum(bed_days) / nullif(sum(admissions), 0) AS avg_stay,
       sum(amount)::DOUBLE / nullif(sum(admissions), 0) AS avg_cost
FROM (VALUES ('default'), ('all_years'), ('region'), ('region_and_cluster')) wanted(selection)
LEFT JOIN selected USING (selection)
GROUP BY selection
