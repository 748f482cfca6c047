-- Voter and election pairs whose codes changed between snapshots.
WITH outcomes AS (
    SELECT voter_id, election_date, extract_date,
        string_agg(DISTINCT history_code, ',' ORDER BY history_code) AS new_codes
    FROM voter_history WHERE election_date <> '' AND history_code <> ''
    GROUP BY ALL
)
SELECT voter_id, election_date, extract_date, lag(extract_date) OVER w AS prev_date,
    lag(new_codes) OVER w AS old_codes, new_codes
FROM outcomes
WINDOW w AS (PARTITION BY voter_id, election_date ORDER BY extract_date)
QUALIFY old_codes <> new_codes
