-- Voters per election, county and history code.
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
counts AS (
    SELECT election_day, county_code, history_code, definition, count(DISTINCT voter_id) AS voters
    FROM dated LEFT JOIN code_lookup ON field_name = 'history_code' AND code = history_code
    GROUP BY ALL
)
SELECT *, voters / sum(voters) OVER (PARTITION BY election_day, county_code) AS share FROM counts
