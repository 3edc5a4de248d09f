-- uses: report_cells
SELECT file_path, line_no, period, metric, entity_id, entity_name, metric_value
FROM report_cells
WHERE chosen AND kept
