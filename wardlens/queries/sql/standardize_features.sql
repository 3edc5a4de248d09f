-- uses: read_annual_sheet
SELECT entity_id,
       coalesce(
           (COLUMNS(* EXCLUDE entity_id) - avg(COLUMNS(* EXCLUDE entity_id)) OVER ())
           / nullif(stddev_pop(COLUMNS(* EXCLUDE entity_id)) OVER (), 0), 0
       ) AS 'z_\0'
FROM (
    SELECT entity_id, admissions_per_bed, avg_stay, beds_per_1k, icu_share_pct
    FROM read_annual_sheet
    WHERE usable
)
