-- Each id's rows of the first snapshot to arrive with it.
SELECT voter.*
FROM voter JOIN snapshot_files f ON f.filename = strftime(extract_date, 'import_%Y%m%d.db')
QUALIFY rank() OVER (PARTITION BY voter_id ORDER BY arrived_at, extract_date DESC) = 1
