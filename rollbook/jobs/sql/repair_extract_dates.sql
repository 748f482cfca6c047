-- Old snapshots' rows with the date of their file's name.
WITH named AS (
    SELECT *,
        try_strptime(regexp_extract(extract_file, '^import_(\d{8})\.db$', 1), '%Y%m%d')::DATE
            AS file_date
    FROM legacy_voter
)
SELECT * EXCLUDE (file_date) REPLACE (coalesce(file_date::VARCHAR, extract_date) AS extract_date),
    file_date IS NOT NULL AND file_date::VARCHAR IS DISTINCT FROM named.extract_date AS changed
FROM named
