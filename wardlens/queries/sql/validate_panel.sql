-- uses: panel_fact
WITH verdicts AS (
    SELECT entity_id, period,
           least(admissions, stays, bed_days, published_avg_stay, amount, deaths,
                 ward_public, ward_all, icu_public, icu_all) < 0 AS negative_value,
           ward_public > ward_all OR icu_public > icu_all AS public_above_all,
           deaths > admissions AS deaths_above_admissions,
           bed_days > 0 AND beds_public = 0 AS activity_without_beds,
           beds_public > 0 AND bed_days > beds_public * days_in_month AS over_capacity
    FROM panel_fact
)
SELECT entity_id, period, rule
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (entity_id, period)) INTO NAME rule VALUE broken)
WHERE broken
