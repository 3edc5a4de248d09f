-- uses: national_kpis, sql_headline_kpis, kpi_cards
WITH routes AS (
    SELECT 'batch' AS route, admissions, occupancy_pct, avg_stay, avg_cost FROM national_kpis
    UNION ALL SELECT 'sql', * FROM sql_headline_kpis
    UNION ALL SELECT * FROM kpi_cards WHERE selection = 'default'
),
figures AS (
    SELECT route, figure, result::VARCHAR::DECIMAL(28, 2) AS result
    FROM routes
    UNPIVOT INCLUDE NULLS (result FOR figure IN (admissions, occupancy_pct, avg_stay, avg_cost))
)
SELECT figure,
       max(result) FILTER (route = 'batch') AS batch_value,
       max(result) FILTER (route = 'sql') AS sql_value,
       max(result) FILTER (route = 'default') AS dashboard_value,
       if(count(result) = 3, max(result) - min(result), NULL)::DECIMAL(28, 2) AS spread,
       count(result) = 0 OR coalesce(spread = 0, false) AS agree
FROM figures
GROUP BY figure
