-- The merge ledger after entering new snapshot files, with the queue of pending ones.
WITH unseen AS (
    SELECT filename,
        try_strptime(regexp_extract(filename, '^import_(\d{8})\.db$', 1), '%Y%m%d')::DATE
            AS extract_date
    FROM snapshot_files ANTI JOIN merge_log USING (filename)
),
entries AS (
    SELECT fid, extract_date, filename, merge_status, false AS is_new FROM merge_log
    UNION ALL
    SELECT (SELECT coalesce(max(fid), 0) FROM merge_log) + row_number() OVER (ORDER BY filename),
        extract_date, filename, NULL, true
    FROM unseen WHERE extract_date IS NOT NULL
)
SELECT *, CASE WHEN merge_status IS NULL
    THEN row_number() OVER (PARTITION BY merge_status ORDER BY filename DESC)::INT END AS queue_no
FROM entries
