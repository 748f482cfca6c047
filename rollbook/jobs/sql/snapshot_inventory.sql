WITH tracked_files AS (
  SELECT info AS filename FROM voter_action_log WHERE action = 'MERGE' AND info IS NOT NULL
), names AS (
  SELECT filename FROM snapshot_files
  UNION SELECT filename FROM merge_log
  UNION SELECT filename FROM tracked_files
), dates AS (
  SELECT extract_date FROM voter
  UNION SELECT extract_date FROM voter_history
  UNION SELECT try_strptime(filename, 'import_%Y%m%d.db')::DATE
    FROM names WHERE regexp_full_match(filename, 'import_[0-9]{8}\.db')
), snapshots AS (
  SELECT extract_date, strftime(extract_date, 'import_%Y%m%d.db') AS filename,
    strftime(extract_date, '%b_%d_%Y') AS delivery
  FROM dates WHERE year(extract_date) > 0
)
SELECT extract_date, filename, delivery,
  filename IN (SELECT filename FROM snapshot_files) AS stored,
  CASE
    WHEN filename IN (SELECT filename FROM merge_log WHERE merge_status IS NOT NULL) THEN 'merged'
    WHEN filename IN (SELECT filename FROM merge_log) THEN 'pending'
    ELSE 'unregistered'
  END AS merge_state,
  filename IN (SELECT filename FROM tracked_files) AS tracked,
  filename IN (SELECT filename FROM snapshot_files)
    AND delivery IN (SELECT delivery FROM delivery_archives) AS can_reimport,
  (SELECT count(*) FROM voter v WHERE v.extract_date = s.extract_date) AS voter_rows,
  (SELECT count(*) FROM voter_history h WHERE h.extract_date = s.extract_date) AS history_rows
FROM snapshots s
