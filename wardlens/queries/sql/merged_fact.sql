-- uses: merged_months
WITH months AS (FROM merged_months)
FROM ({fact_rules})
