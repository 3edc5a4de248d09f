-- The extract's additive columns, with unknown labels spelled out.
-- uses: dashboard_extract
SELECT entity_id, entity_name, closed_year, period_date,
       coalesce(COLUMNS(['entity_abbr', 'region', 'cluster_name']), '(none)'),
       admissions, bed_days, amount, deaths, beds_public, population,
       beds_public * days_in_month AS capacity
FROM dashboard_extract
