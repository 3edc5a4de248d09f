-- uses: read_annual_sheet
WITH means AS (
    SELECT cluster_name, count(*) AS entities,
           avg(COLUMNS(['admissions_per_bed', 'avg_stay', 'beds_per_1k', 'icu_share_pct']))
    FROM read_annual_sheet JOIN cluster_labels USING (entity_id)
    WHERE usable AND cluster_name IS NOT NULL
    GROUP BY cluster_name
),
busiest AS (SELECT cluster_name FROM means ORDER BY admissions_per_bed DESC, cluster_name LIMIT 1),
slowest AS (
    SELECT cluster_name FROM means ANTI JOIN busiest USING (cluster_name)
    ORDER BY avg_stay DESC, cluster_name LIMIT 1
)
SELECT *, earned_name = cluster_name AS name_holds
FROM (
    SELECT *,
           CASE WHEN cluster_name IN (FROM busiest) THEN 'Alta pressão'
                WHEN cluster_name IN (FROM slowest) THEN 'Baixa rotatividade'
                ELSE 'Rede folgada' END AS earned_name
    FROM means
)
