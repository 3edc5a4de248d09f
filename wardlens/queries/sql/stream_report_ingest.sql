-- uses: report_monthly_values
SELECT split_part(file_path, '/', 1) AS batch, metric, file_path,
       count(*) AS row_count,
       count(*) - count(metric_value) AS missing_values,
       sum(metric_value) AS value_total,
       max(period) AS last_period
FROM report_monthly_values
GROUP BY ALL
