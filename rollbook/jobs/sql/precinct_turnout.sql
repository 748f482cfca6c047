-- Eligible and voting present voters per election and precinct.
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
present AS (
    SELECT DISTINCT ON (voter_id) * FROM newest ORDER BY ALL NULLS FIRST
),
ballots AS (
    SELECT DISTINCT voter_id, election_day, true AS took_part
    FROM dated WHERE history_code IN ('A', 'E', 'Y')
)
SELECT election_day, county_code, precinct, count(*) AS eligible, count(took_part) AS voted,
    count(took_part) / count(*) AS turnout
FROM present
JOIN (SELECT DISTINCT election_day FROM dated) ON election_day >=
    try_strptime(regexp_extract(registration_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE
LEFT JOIN ballots USING (voter_id, election_day)
GROUP BY ALL
