-- Each present voter's record of counted ballots.
WITH master AS (
    SELECT * FROM voter_history
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY voter_id, election_date)
),
dated AS (
    SELECT *,
        try_strptime(regexp_extract(election_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE
            AS election_day
    FROM master
    WHERE election_day IS NOT NULL
),
newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
ballots AS (
    SELECT * FROM dated WHERE history_code IN ('A', 'E', 'Y')
),
methods AS (
    SELECT DISTINCT ON (voter_id) voter_id, history_code AS usual_method
    FROM ballots
    GROUP BY voter_id, history_code
    ORDER BY count(DISTINCT election_day) DESC, history_code
)
SELECT voter_id, count(DISTINCT election_day)::INT AS elections,
    count(DISTINCT election_day) FILTER (election_type = 'GEN')::INT AS generals,
    count(DISTINCT election_day) FILTER (election_type = 'PRI')::INT AS primaries,
    min(election_day) AS first_vote, max(election_day) AS last_vote, usual_method
FROM (SELECT DISTINCT voter_id FROM newest)
LEFT JOIN ballots USING (voter_id)
LEFT JOIN methods USING (voter_id)
GROUP BY ALL
