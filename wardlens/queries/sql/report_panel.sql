-- uses: report_monthly_values, report_population_values, loadable_reports
WITH settled AS (
    SELECT entity_id, entity_name, period, metric,
           if(count(DISTINCT metric_value) = 1, max(metric_value), NULL) AS figure
    FROM report_monthly_values SEMI JOIN loadable_reports USING (file_path)
    GROUP BY ALL
),
residents AS (
    SELECT entity_id, ref_year, max(population) AS population
    FROM report_population_values SEMI JOIN loadable_reports USING (file_path)
    GROUP BY ALL
    HAVING count(DISTINCT population) = 1
),
newest AS (
    SELECT entity_id, population
    FROM residents
    WHERE ref_year = (SELECT max(ref_year) FROM residents)
)
SELECT entity_id, entity_name, period[1:4]::INT AS ref_year, period[6:7]::INT AS ref_month, period,
       max(figure) FILTER (metric = 'admissions') AS admissions,
       max(figure) FILTER (metric = 'stays') AS stays,
       max(figure) FILTER (metric = 'bed_days') AS bed_days,
       max(figure) FILTER (metric = 'published_avg_stay') AS published_avg_stay,
       try_cast((max(figure) FILTER (metric = 'amount'))::VARCHAR AS DECIMAL(18, 2)) AS amount,
       max(figure) FILTER (metric = 'deaths') AS deaths,
       max(figure) FILTER (metric = 'ward_public') AS ward_public,
       max(figure) FILTER (metric = 'ward_all') AS ward_all,
       max(figure) FILTER (metric = 'icu_public') AS icu_public,
       max(figure) FILTER (metric = 'icu_all') AS icu_all,
       max(population) AS population,
       day(last_day((period || '-01')::DATE))::INT AS days_in_month
FROM settled LEFT JOIN newest USING (entity_id)
GROUP BY entity_id, entity_name, period
