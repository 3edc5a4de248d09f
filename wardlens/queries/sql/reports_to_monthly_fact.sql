-- uses: report_panel
WITH months AS (FROM report_panel)
FROM ({fact_rules})
