-- uses: annual_indicators
SELECT row_number() OVER (ORDER BY admissions DESC, entity_id, entity_name) AS position,
       entity_id, entity_name, admissions
FROM annual_indicators
