-- Ids with history but no voter row in a snapshot.
WITH orphans AS (
    SELECT extract_date, voter_id, count(*) AS history_rows
    FROM voter_history ANTI JOIN voter USING (voter_id, extract_date)
    GROUP BY ALL
),
nearest AS (
    SELECT o.*, max(v.extract_date) FILTER (v.extract_date < o.extract_date) AS last_listed,
        min(v.extract_date) FILTER (v.extract_date > o.extract_date) AS next_listed
    FROM orphans o LEFT JOIN voter v ON v.voter_id = o.voter_id
    GROUP BY ALL
)
SELECT *,
    CASE WHEN last_listed IS NULL THEN if(next_listed IS NULL, 'unknown', 'early')
        ELSE if(next_listed IS NULL, 'former', 'gap') END AS kind
FROM nearest
