-- uses: sheet_points, profile_centres
SELECT entity_id, ranked[1].name AS cluster_name, ranked[1].distance AS distance,
       ranked[2].name AS runner_up
FROM (
    SELECT entity_id, (SELECT centres FROM profile_centres) AS centres, point
    FROM sheet_points
    WHERE cluster_name IS NULL
), LATERAL (
    SELECT list_sort([{'distance': list_distance(point, c.centre), 'name': c.name}
                      FOR c IN centres]) AS ranked
)
