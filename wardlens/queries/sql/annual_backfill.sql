-- uses: panel_fact
WITH fact AS (FROM panel_fact)
FROM ({annual_rules})
