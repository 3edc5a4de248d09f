-- The chosen files of the batches that lack no required report.
-- uses: report_selection, report_missing_metrics
SELECT file_path
FROM report_selection
WHERE batch NOT IN (SELECT batch FROM report_missing_metrics WHERE required)
