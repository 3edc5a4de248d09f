-- uses: metric_names, report_selection, report_monthly_values
SELECT metric,
       (SELECT count(*) FROM report_selection s WHERE s.metric = m.metric) AS files,
       count(entity_id) AS row_count,
       count(entity_id) - count(metric_value) AS missing_values,
       count(DISTINCT entity_id) AS entities,
       min(period) AS first_period,
       max(period) AS last_period
FROM metric_names m LEFT JOIN report_monthly_values USING (metric)
GROUP BY metric
