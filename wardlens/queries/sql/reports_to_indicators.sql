-- uses: reports_to_monthly_fact
WITH fact AS (FROM reports_to_monthly_fact)
SELECT * EXCLUDE (ref_year) FROM ({annual_rules}) WHERE ref_year = 2025
