-- uses: network_totals
SELECT * EXCLUDE (is_nation, region, entities) FROM network_totals WHERE is_nation
