-- Each master history record with its voter's place on the roll on election day.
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
roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
),
placed AS (
    SELECT *, (
        SELECT coalesce(max(day) FILTER (day <= d.election_day), min(day))
        FROM (SELECT voter_id, extract_date AS day FROM roll) r WHERE r.voter_id = d.voter_id
    ) AS roll_date
    FROM dated d
)
SELECT p.voter_id, election_day, election_type, history_code,
    CASE WHEN roll_date IS NULL THEN 'none' WHEN roll_date <= election_day THEN 'before'
        ELSE 'after' END AS basis,
    roll_date, r.county_code AS roll_county, precinct, party_affiliation
FROM placed p LEFT JOIN roll r ON r.voter_id = p.voter_id AND r.extract_date = p.roll_date
