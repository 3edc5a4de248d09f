-- uses: report_catalog
SELECT split_part(file_path, '/', 1) AS batch, metric, file_path,
       count(*) OVER (PARTITION BY batch, metric) AS candidates
FROM report_catalog
WHERE metric IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY batch, metric ORDER BY string_split(file_path, '/') DESC) = 1
