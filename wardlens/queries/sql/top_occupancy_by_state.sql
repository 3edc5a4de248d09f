-- uses: panel_fact
WITH totals AS (
    SELECT state_code, entity_id, sum(bed_days) AS used,
           sum(beds_public * days_in_month) AS capacity
    FROM panel_fact
    WHERE ref_year = 2025 AND NOT suspect
    GROUP BY ALL
),
rates AS (
    SELECT state_code, entity_id, 100 * used / nullif(capacity, 0) AS occupancy_pct,
           100 * sum(used) OVER state / nullif(sum(capacity) OVER state, 0) AS state_occupancy_pct
    FROM totals
    WINDOW state AS (PARTITION BY state_code)
)
SELECT state_code,
       (row_number() OVER (PARTITION BY state_code ORDER BY occupancy_pct DESC, entity_id))::INT
           AS position,
       entity_id, occupancy_pct, state_occupancy_pct
FROM rates
WHERE occupancy_pct IS NOT NULL
QUALIFY position <= 10
