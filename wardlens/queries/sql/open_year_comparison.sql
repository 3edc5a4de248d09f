-- uses: panel_fact
WITH valid AS (FROM panel_fact WHERE NOT suspect),
pairs AS (
    SELECT entity_id, ref_month, unnest([later.state_code, 0]) AS state_code
    FROM valid earlier JOIN valid later USING (entity_id, ref_month)
    WHERE earlier.ref_year = 2025 AND later.ref_year = 2026
),
years AS (
    SELECT pairs.state_code, ref_year, count(*) AS pairs, count(DISTINCT entity_id) AS entities,
           unnest(['admissions', 'occupancy_pct', 'avg_stay', 'avg_cost']) AS figure,
           unnest([sum(admissions),
                   100 * sum(bed_days) / nullif(sum(beds_public * days_in_month), 0),
                   sum(bed_days) / nullif(sum(admissions), 0),
                   sum(amount)::DOUBLE / nullif(sum(admissions), 0)]) AS level
    FROM pairs JOIN valid USING (entity_id, ref_month)
    WHERE ref_year IN (2025, 2026)
    GROUP BY pairs.state_code, ref_year
)
SELECT state_code, figure, later.pairs, later.entities,
       earlier.level AS closed_value, later.level AS open_value,
       100 * (open_value - closed_value) / nullif(closed_value, 0) AS change_pct
FROM years earlier JOIN years later USING (state_code, figure)
WHERE earlier.ref_year = 2025 AND later.ref_year = 2026
