-- uses: read_annual_sheet
WITH figures AS (
    UNPIVOT (FROM read_annual_sheet WHERE occupancy_pct IS NOT NULL)
    ON admissions_per_bed, avg_stay, beds_per_1k, icu_share_pct, avg_cost
    INTO NAME feature VALUE figure
)
SELECT feature, count(figure) AS pairs,
       if(count(DISTINCT figure) > 1 AND count(DISTINCT occupancy_pct) > 1,
          corr(figure, occupancy_pct), NULL) AS correlation
FROM (VALUES ('admissions_per_bed'), ('avg_stay'), ('beds_per_1k'), ('icu_share_pct'), ('avg_cost'))
    wanted(feature)
LEFT JOIN figures USING (feature)
GROUP BY feature
