-- Successive sightings of an id with snapshots between them.
WITH roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
),
calendar AS (
    SELECT extract_date, row_number() OVER w AS place,
        lag(extract_date) OVER w AS prev_date, lead(extract_date) OVER w AS next_date
    FROM (SELECT DISTINCT extract_date FROM voter)
    WINDOW w AS (ORDER BY extract_date)
)
SELECT voter_id, lag(extract_date) OVER w AS last_seen, extract_date AS back_on,
    (place - lag(place) OVER w - 1)::INT AS missed,
    lag(county_code) OVER w AS old_county, lag(voter_status) OVER w AS old_status,
    county_code AS new_county, voter_status AS new_status
FROM roll JOIN calendar USING (extract_date)
WINDOW w AS (PARTITION BY voter_id ORDER BY extract_date)
QUALIFY missed > 0
