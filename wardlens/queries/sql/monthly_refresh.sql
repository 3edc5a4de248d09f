-- uses: merged_fact
WITH fact AS (FROM merged_fact)
SELECT * EXCLUDE (ref_year) FROM ({annual_rules}) WHERE ref_year = 2025
