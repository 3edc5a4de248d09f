-- uses: panel_months, newest_population
SELECT entity_id, period, (SELECT max(population_year) FROM newest_population) AS population_year,
       population
FROM panel_months
