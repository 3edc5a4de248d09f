-- uses: read_annual_sheet
SELECT entity_id,
       row_number() OVER (ORDER BY cluster_name NULLS LAST, entity_name NULLS LAST, entity_id)
           AS position,
       cluster_name, entity_name, admissions_per_bed, avg_stay, beds_per_1k, icu_share_pct,
       occupancy_pct, avg_cost
FROM read_annual_sheet LEFT JOIN cluster_labels USING (entity_id)
