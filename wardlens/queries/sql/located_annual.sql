-- uses: annual_indicators, region_codes
SELECT a.*, coalesce(region, '(none)') AS region
FROM annual_indicators a
LEFT JOIN entity_registry USING (entity_id)
LEFT JOIN region_codes USING (state_code)
