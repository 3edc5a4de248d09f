-- uses: monthly_fact, panel_months, region_codes
SELECT f.*, entity_abbr, region, cluster_name,
       make_date(ref_year, ref_month, 1) AS period_date, ref_year = 2025 AS closed_year
FROM monthly_fact f
JOIN (SELECT entity_id, period, state_code FROM panel_months) USING (entity_id, period)
LEFT JOIN region_codes USING (state_code)
LEFT JOIN (SELECT entity_id, entity_abbr FROM entity_registry) USING (entity_id)
LEFT JOIN cluster_labels USING (entity_id)
