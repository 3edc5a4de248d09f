-- uses: mean_distances
SELECT coalesce(s.cluster_name, '(all)') AS cluster_name, count(*) AS points,
       avg(if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)))
           AS squared_silhouette
FROM (
    SELECT entity_id, cluster_name,
           max(squared) FILTER (other = cluster_name) AS a,
           min(squared) FILTER (other <> cluster_name) AS b
    FROM mean_distances
    GROUP BY ALL
) s
GROUP BY ROLLUP (s.cluster_name)
