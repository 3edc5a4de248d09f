-- uses: measures_by_slicers, entities_above_threshold
SELECT max(COLUMNS(* EXCLUDE (closed_year, region, cluster_name))),
       (SELECT coalesce(max(above_60), 0) FROM entities_above_threshold e
        WHERE e.region = '(all)' AND e.cluster_name = '(all)') AS entities_above_60
FROM measures_by_slicers
WHERE closed_year = 'true' AND region = '(all)' AND cluster_name = '(all)'
