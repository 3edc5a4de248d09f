-- uses: panel_fact
WITH calendar AS (
    SELECT entity_id, printf('2025-%02d', unnest(range(1, 13))) AS period
    FROM (SELECT DISTINCT entity_id FROM monthly_panel)
)
SELECT entity_id,
       count(*) FILTER (NOT suspect) AS valid_months,
       count(*) FILTER (suspect) AS suspect_months,
       count(*) FILTER (suspect IS NULL) AS absent_months,
       string_agg(period, ',' ORDER BY period) FILTER (suspect IS NOT FALSE) AS lacking
FROM calendar LEFT JOIN panel_fact USING (entity_id, period)
GROUP BY entity_id
HAVING valid_months < 12
