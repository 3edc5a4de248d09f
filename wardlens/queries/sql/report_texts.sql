-- Each CSV file as a list of lines. Bytes that are not valid UTF-8 are read as Latin-1.
WITH unmarked AS (
    SELECT file_path, regexp_replace(hex(coalesce(file_bytes, ''::BLOB)), '^EFBBBF', '') AS digits
    FROM report_files
    WHERE ends_with(file_path, '.csv')
),
decoded AS (
    SELECT file_path,
           coalesce(
               try(decode(unhex(digits))),
               array_to_string([chr(('0x' || b)::INT)
                                FOR b IN regexp_extract_all(digits, '..')], '')
           ) AS content
    FROM unmarked
)
SELECT file_path, regexp_split_to_array(content, '\r?\n') AS lines
FROM decoded
