-- One row holding the list of published profiles with their centres.
-- uses: sheet_points
SELECT list({'name': cluster_name, 'centre': centre}) AS centres
FROM (
    SELECT cluster_name, [avg(point[1]), avg(point[2]), avg(point[3]), avg(point[4])] AS centre
    FROM sheet_points
    WHERE cluster_name IS NOT NULL
    GROUP BY cluster_name
)
