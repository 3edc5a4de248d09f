-- uses: dashboard_extract
SELECT entity_id, period, entity_name, region, cluster_name, admissions, bed_days, amount
FROM dashboard_extract
WHERE closed_year AND region IN ('Nordeste', 'Sudeste')
  AND cluster_name IN ('Alta pressão', 'Baixa rotatividade')
