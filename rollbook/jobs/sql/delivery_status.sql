-- Whether each delivery is stored, due or has no date.
WITH labels AS (
    SELECT delivery,
        try_strptime(
            regexp_extract(delivery, '^[A-Z][a-z]{2}_\d\d?_\d{4}$'), '%b_%d_%Y'
        )::DATE AS extract_date,
        count(*) AS archives
    FROM delivery_archives GROUP BY ALL
)
SELECT labels.*,
    CASE WHEN extract_date IS NULL THEN 'no_date' WHEN filename IS NULL THEN 'due' ELSE 'stored' END
        AS status,
    strftime(extract_date, '%b_%d_%Y') AS standard_label
FROM labels LEFT JOIN snapshot_files ON filename = strftime(extract_date, 'import_%Y%m%d.db')
