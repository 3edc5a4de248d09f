-- uses: panel_fact
SELECT entity_id, period, admissions,
       median(admissions) OVER (PARTITION BY entity_id) AS median_admissions, median_ratio, suspect
FROM panel_fact
