-- The distinct months of the panel, dated and with their population.
-- uses: newest_population
SELECT months.*, printf('%04d-%02d', ref_year, ref_month) AS period, population,
       day(last_day(make_date(ref_year, ref_month, 1)))::INT AS days_in_month
FROM (SELECT DISTINCT * FROM monthly_panel) months LEFT JOIN newest_population USING (entity_id)
