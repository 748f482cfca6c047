-- Runs of consecutive snapshots with the same county, precinct, party and status.
WITH roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
),
calendar AS (
    SELECT extract_date, row_number() OVER w AS place,
        lag(extract_date) OVER w AS prev_date, lead(extract_date) OVER w AS next_date
    FROM (SELECT DISTINCT extract_date FROM voter)
    WINDOW w AS (ORDER BY extract_date)
),
sightings AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY voter_id, county_code, precinct, party_affiliation, voter_status ORDER BY place
    ) AS run
    FROM roll JOIN calendar USING (extract_date)
)
SELECT voter_id, row_number() OVER (PARTITION BY voter_id ORDER BY min(place))::INT AS version_no,
    county_code, precinct, party_affiliation, voter_status,
    min(extract_date) AS valid_from, last(next_date ORDER BY place) AS valid_to
FROM sightings
GROUP BY voter_id, county_code, precinct, party_affiliation, voter_status, run
