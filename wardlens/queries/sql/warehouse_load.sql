-- uses: panel_fact, annual_indicators, mart_view
SELECT 'monthly_fact' AS object_name, count(*) AS row_count, count(DISTINCT entity_id) AS entities,
       sum(admissions) AS admissions, sum(amount) AS amount
FROM panel_fact
UNION ALL
SELECT 'annual_indicators', count(*), count(DISTINCT entity_id), sum(admissions), sum(amount)
FROM annual_indicators
UNION ALL
SELECT 'cluster_labels', count(*), count(DISTINCT entity_id), NULL, NULL
FROM cluster_labels
UNION ALL
SELECT 'mart_view', count(*), count(DISTINCT district_code),
       sum(approved_admissions), sum(total_paid)
FROM mart_view
