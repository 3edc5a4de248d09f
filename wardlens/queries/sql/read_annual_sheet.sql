WITH trimmed AS (
    SELECT entity_id, entity_name, trim(COLUMNS(* EXCLUDE (entity_id, entity_name)), e' \t')
    FROM annual_sheet
),
figures AS (
    SELECT entity_id, entity_name,
           nullif(replace(regexp_extract(
               COLUMNS(* EXCLUDE (entity_id, entity_name)), '^[+-]?[0-9]+([.,][0-9]+)?$'
           ), ',', '.'), '')::DOUBLE
    FROM trimmed
)
SELECT *, admissions_per_bed + avg_stay + beds_per_1k + icu_share_pct IS NOT NULL AS usable
FROM figures
