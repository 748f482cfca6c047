-- The rows that the pending snapshots add to the master of the finished ones.
WITH known AS (
    SELECT voter_id FROM voter
    WHERE strftime(extract_date, 'import_%Y%m%d.db')
        IN (SELECT filename FROM merge_log WHERE merge_status IS NOT NULL)
)
SELECT * FROM voter ANTI JOIN known USING (voter_id)
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY voter_id)
