-- uses: report_texts
WITH titles AS (
    SELECT file_path,
           regexp_replace(coalesce(lines[1], ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS title,
           regexp_replace(coalesce(lines[2], ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS subtitle
    FROM report_texts
)
SELECT file_path, title, subtitle,
       CASE
           WHEN t LIKE '%tabela 6579%' OR t LIKE '%população residente%' THEN 'population'
           WHEN t LIKE '%morbidade hospitalar%' THEN CASE
               WHEN s LIKE 'aih aprovadas%' THEN 'admissions'
               WHEN s LIKE 'internações%' THEN 'stays'
               WHEN s LIKE 'dias permanência%' THEN 'bed_days'
               WHEN s LIKE 'média permanência%' THEN 'published_avg_stay'
               WHEN s LIKE 'valor total%' THEN 'amount'
               WHEN s LIKE 'óbitos%' THEN 'deaths'
           END
           WHEN t LIKE '%leitos%' THEN if(t LIKE '%complementares%', 'icu', 'ward') || CASE
               WHEN s LIKE 'quantidade sus%' THEN '_public'
               WHEN s LIKE 'quantidade existente%' THEN '_all'
           END
       END AS metric
FROM (SELECT *, lower(title) AS t, lower(subtitle) AS s FROM titles)
