-- Voters with several distinct counted-ballot records in one election.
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
)
SELECT voter_id, election_day, extract_date, count(*)::INT AS records,
    count(DISTINCT county_code)::INT AS counties,
    string_agg(DISTINCT history_code, ',' ORDER BY history_code) AS codes
FROM (SELECT DISTINCT * FROM dated WHERE history_code IN ('A', 'E', 'Y'))
GROUP BY ALL
HAVING records > 1
