-- uses: standardize_features
SELECT entity_id, cluster_name,
       [z_admissions_per_bed, z_avg_stay, z_beds_per_1k, z_icu_share_pct] AS point
FROM standardize_features LEFT JOIN cluster_labels USING (entity_id)
