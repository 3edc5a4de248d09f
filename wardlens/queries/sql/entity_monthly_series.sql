-- uses: dashboard_rows
SELECT entity_name, period_date, sum(admissions) AS admissions
FROM dashboard_rows
WHERE closed_year
GROUP BY ALL
