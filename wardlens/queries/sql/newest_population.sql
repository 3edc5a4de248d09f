SELECT DISTINCT entity_id, ref_year AS population_year, population
FROM population_estimates
WHERE ref_year = (SELECT max(ref_year) FROM population_estimates WHERE population IS NOT NULL)
