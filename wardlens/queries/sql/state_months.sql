-- uses: panel_months
WITH residents AS (
    SELECT state_code, sum(population)::BIGINT AS residents
    FROM (SELECT DISTINCT state_code, entity_id, population FROM panel_months)
    GROUP BY state_code
)
SELECT state_code AS entity_id, state_name AS entity_name, ref_year, ref_month, days_in_month,
       residents AS population,
       sum(COLUMNS(['admissions', 'bed_days', 'amount', 'deaths',
                    'ward_public', 'ward_all', 'icu_public', 'icu_all']))
FROM panel_months JOIN residents USING (state_code) LEFT JOIN state_registry USING (state_code)
GROUP BY state_code, state_name, ref_year, ref_month, days_in_month, residents
