-- uses: panel_fact
SELECT ref_year, count(occupancy_pct) AS rated_rows,
       100 * sum(bed_days) / nullif(sum(beds_public * days_in_month), 0) AS ratio_of_sums,
       avg(occupancy_pct) AS mean_of_ratios,
       mean_of_ratios - ratio_of_sums AS gap
FROM panel_fact
GROUP BY ref_year
