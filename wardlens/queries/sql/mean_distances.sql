-- Brute force: each labelled point's mean distance to the other points of every profile.
-- uses: sheet_points
SELECT p.entity_id, p.cluster_name, q.cluster_name AS other,
       avg(list_distance(p.point, q.point)) FILTER (p.entity_id <> q.entity_id) AS plain,
       avg(list_distance(p.point, q.point) ** 2) FILTER (p.entity_id <> q.entity_id) AS squared
FROM sheet_points p JOIN sheet_points q ON p.cluster_name IS NOT NULL AND q.cluster_name IS NOT NULL
GROUP BY ALL
