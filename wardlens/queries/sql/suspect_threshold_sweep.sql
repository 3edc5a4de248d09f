-- uses: panel_fact
WITH flags AS (
    SELECT *, admissions IS NULL OR coalesce(median_ratio < threshold_pct / 100, false) AS dropped
    FROM (SELECT *, unnest([40, 50, 60, 70, 80]) AS threshold_pct FROM panel_fact)
    WHERE ref_year = 2025
),
years AS (
    SELECT threshold_pct, count(*) AS months, sum(admissions) AS admitted, sum(bed_days) AS used,
           sum(amount) AS paid, avg(beds_public) AS beds, sum(days_in_month) AS days
    FROM flags
    WHERE NOT dropped
    GROUP BY threshold_pct, entity_id, entity_name
)
SELECT threshold_pct,
       (SELECT count(*) FROM flags f WHERE dropped AND f.threshold_pct = t.threshold_pct)
           AS suspect_months,
       coalesce(sum(months), 0)::BIGINT AS valid_months,
       coalesce(sum(admitted), 0) AS admissions,
       100 * coalesce(sum(used), 0) / nullif(sum(beds) * max(days), 0) AS occupancy_pct,
       coalesce(sum(used), 0) / nullif(sum(admitted), 0) AS avg_stay,
       coalesce(sum(paid), 0)::DOUBLE / nullif(sum(admitted), 0) AS avg_cost
FROM (VALUES (40), (50), (60), (70), (80)) t(threshold_pct) LEFT JOIN years USING (threshold_pct)
GROUP BY threshold_pct
