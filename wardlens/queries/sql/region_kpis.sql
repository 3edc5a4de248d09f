-- uses: network_totals
SELECT * EXCLUDE (is_nation) FROM network_totals WHERE NOT is_nation
