-- uses: state_months
WITH months AS (FROM state_months), fact AS ({fact_rules})
SELECT entity_id AS state_code, entity_name AS state_name,
       * EXCLUDE (ref_year, entity_id, entity_name)
FROM ({annual_rules})
WHERE ref_year = 2025
