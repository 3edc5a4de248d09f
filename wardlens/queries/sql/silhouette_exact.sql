-- uses: mean_distances
SELECT entity_id, cluster_name, nearest_other,
       if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM (
    SELECT entity_id, cluster_name,
           max(plain) FILTER (other = cluster_name) AS a,
           min(plain) FILTER (other <> cluster_name) AS b,
           first(other ORDER BY plain, other) FILTER (other <> cluster_name) AS nearest_other
    FROM mean_distances
    GROUP BY ALL
)
