-- When each county first reported its records of each election.
WITH records AS (
    SELECT try_strptime(regexp_extract(election_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE
            AS election_day,
        county_code, voter_id, min(extract_date) AS first_reported
    FROM voter_history
    WHERE election_day > (SELECT min(extract_date) FROM voter_history)
    GROUP BY ALL
),
counts AS (
    SELECT election_day, county_code, first_reported,
        (first_reported - election_day)::INT AS lag_days, count(*) AS records
    FROM records GROUP BY ALL
)
SELECT *, sum(records) OVER (w ORDER BY first_reported) / sum(records) OVER w AS cumulative_share
FROM counts
WINDOW w AS (PARTITION BY election_day, county_code)
