-- uses: kpi_cards
SELECT round(admissions) AS admissions,
       COLUMNS(['occupancy_pct', 'avg_stay', 'avg_cost'])::VARCHAR::DECIMAL(28, 2)::DOUBLE
FROM kpi_cards
WHERE selection = 'default'
