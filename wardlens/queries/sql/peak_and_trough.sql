-- uses: monthly_series
SELECT state_code,
       strftime(first(period_date ORDER BY admissions DESC, period_date), '%Y-%m') AS peak_period,
       max(admissions) AS peak_admissions,
       strftime(first(period_date ORDER BY admissions, period_date), '%Y-%m') AS trough_period,
       min(admissions) AS trough_admissions
FROM monthly_series
WHERE closed_year AND admissions IS NOT NULL
GROUP BY state_code
