-- Each archive's kind, and whether an import reads it.
WITH described AS (
    SELECT archive_id, delivery, archive_name,
        try_strptime(
            regexp_extract(delivery, '^[A-Z][a-z]{2}_\d\d?_\d{4}$'), '%b_%d_%Y'
        )::DATE AS extract_date,
        strftime(extract_date, 'import_%Y%m%d.db') AS snapshot_file,
        coalesce(octet_length(content), 0) AS size_bytes,
        CASE WHEN archive_name LIKE '%History%.zip' THEN 'history'
            WHEN archive_name LIKE '%Registration%.zip' THEN 'registration'
            WHEN archive_name LIKE '%Detail%.zip' THEN 'detail'
            ELSE 'other' END AS kind
    FROM delivery_archives
),
chosen AS (
    SELECT *, size_bytes > 0 AND (kind IN ('history', 'registration') OR kind = 'detail' AND NOT
        bool_or(kind = 'registration' AND size_bytes > 0) OVER (PARTITION BY delivery)) AS selected
    FROM described
)
SELECT *, selected AND 1 = row_number() OVER (
    PARTITION BY delivery, selected, kind ORDER BY archive_name, archive_id
) AS is_first
FROM chosen
