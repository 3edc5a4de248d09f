-- uses: panel_fact
SELECT entity_id, period, avg_stay, published_avg_stay, avg_stay - published_avg_stay AS difference
FROM panel_fact
WHERE abs(difference) > 0.25
