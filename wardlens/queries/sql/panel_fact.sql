-- uses: panel_months
WITH months AS (FROM panel_months)
FROM ({fact_rules})
