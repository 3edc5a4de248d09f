-- uses: metric_names
SELECT DISTINCT *, printf('%04d-%02d', ref_year, ref_month) AS period
FROM metric_releases SEMI JOIN metric_names USING (metric)
