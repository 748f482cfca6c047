-- The size of each county's extract of the newest snapshot.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
listed AS (
    SELECT county_code, voter_id, extract_date, count(*) AS copies
    FROM newest WHERE county_code <> '' GROUP BY ALL
),
per_voter AS (
    SELECT l.county_code, l.voter_id, copies, count(h.voter_id) AS records,
        count(h.voter_id) FILTER (h.county_code IS DISTINCT FROM l.county_code) AS elsewhere
    FROM listed l
    LEFT JOIN voter_history h ON h.voter_id = l.voter_id AND h.extract_date = l.extract_date
    GROUP BY ALL
)
SELECT county_code, sum(copies)::BIGINT AS voter_rows, count(*) AS voters,
    sum(records)::BIGINT AS history_rows, sum(elsewhere)::BIGINT AS history_elsewhere
FROM per_voter
GROUP BY ALL
