-- uses: panel_fact
SELECT entity_id, period, entity_name, admissions, median_ratio FROM panel_fact WHERE suspect
