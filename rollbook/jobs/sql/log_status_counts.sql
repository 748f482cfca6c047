-- Voter rows per status in the snapshots that the action log lacks.
SELECT strftime(extract_date, 'import_%Y%m%d.db') AS extract_file, voter_status, count(*) AS voters
FROM voter
ANTI JOIN voter_action_log ON action = 'MERGE' AND info = strftime(extract_date, 'import_%Y%m%d.db')
GROUP BY ALL
