-- Pairs that a merge by election keeps and a merge by voter loses.
WITH master AS (
    SELECT * FROM voter_history
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY voter_id, election_date)
),
kept AS (
    SELECT voter_id, max(extract_date) AS kept_date FROM voter_history GROUP BY ALL
)
SELECT voter_id, election_date, extract_date AS last_seen, kept_date, count(*) AS lost_rows
FROM master JOIN kept USING (voter_id)
WHERE extract_date < kept_date
GROUP BY ALL
