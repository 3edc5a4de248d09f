-- uses: report_monthly_values, report_population_values, loadable_reports
SELECT entity_id, entity_name, period, metric
FROM report_monthly_values SEMI JOIN loadable_reports USING (file_path)
GROUP BY ALL
HAVING count(DISTINCT metric_value) > 1
UNION ALL
SELECT entity_id, NULL, ref_year::VARCHAR, 'population'
FROM report_population_values SEMI JOIN loadable_reports USING (file_path)
GROUP BY entity_id, ref_year
HAVING count(DISTINCT population) > 1
