-- uses: merge_releases, newest_population
SELECT *, day(last_day(make_date(ref_year, ref_month, 1))) AS days_in_month
FROM merge_releases LEFT JOIN newest_population USING (entity_id)
