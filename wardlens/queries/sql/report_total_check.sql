-- uses: report_cells
WITH numbers AS (
    SELECT *, digits::DECIMAL(38, 12) AS figure
    FROM report_cells
    WHERE chosen AND metric <> 'published_avg_stay'
),
totals AS (
    SELECT file_path, period, metric,
           round(first(figure ORDER BY line_no) FILTER (label = 'Total'), 2) AS stated,
           round(coalesce(sum(figure) FILTER (coded), 0), 2) AS added
    FROM numbers
    GROUP BY ALL
)
SELECT file_path, period, metric, stated::DECIMAL(28, 2) AS stated_total,
       added::DECIMAL(28, 2) AS lines_total, (added - stated)::DECIMAL(28, 2) AS difference
FROM totals
WHERE stated <> added
