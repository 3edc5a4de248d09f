-- uses: annual_backfill, read_annual_sheet, profile_centres
WITH scaling AS (
    SELECT [avg(admissions_per_bed), avg(avg_stay), avg(beds_per_1k), avg(icu_share_pct)] AS means,
           [stddev_pop(admissions_per_bed), stddev_pop(avg_stay), stddev_pop(beds_per_1k),
            stddev_pop(icu_share_pct)] AS deviations
    FROM read_annual_sheet
    WHERE usable
),
full_years AS (
    SELECT entity_id, ref_year, [admissions_per_bed, avg_stay, beds_per_1k, icu_share_pct] AS raw,
           (SELECT means FROM scaling) AS means, (SELECT deviations FROM scaling) AS deviations,
           (SELECT centres FROM profile_centres) AS centres
    FROM annual_backfill
    WHERE valid_months = 12 AND list_count(raw) = 4
),
points AS (
    SELECT *,
           [coalesce((raw[i] - means[i]) / nullif(deviations[i], 0), 0) FOR i IN [1, 2, 3, 4]] AS z
    FROM full_years
    WHERE centres IS NOT NULL
),
named AS (
    SELECT entity_id, ref_year,
           list_sort([{'gap': list_distance(z, c.centre), 'name': c.name} FOR c IN centres])[1].name
               AS name
    FROM points
)
SELECT later.ref_year, earlier.name AS from_name, later.name AS to_name, count(*) AS entities
FROM named later
JOIN named earlier ON earlier.entity_id = later.entity_id AND earlier.ref_year = later.ref_year - 1
GROUP BY ALL
