-- uses: read_annual_sheet
SELECT cluster_name, count(entity_name) AS entities,
       round_even(avg(COLUMNS(['admissions_per_bed', 'avg_stay', 'beds_per_1k', 'icu_share_pct',
                               'occupancy_pct', 'avg_cost'])), 2)
FROM read_annual_sheet JOIN cluster_labels USING (entity_id)
WHERE cluster_name IS NOT NULL
GROUP BY cluster_name
