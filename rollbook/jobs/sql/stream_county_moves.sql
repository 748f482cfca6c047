-- Each move of an id between counties.
WITH sightings AS (
    SELECT voter_id, extract_date, min(county_code) AS to_county
    FROM voter WHERE county_code <> ''
    GROUP BY ALL
)
SELECT voter_id, extract_date, lag(extract_date) OVER w AS prev_date,
    lag(to_county) OVER w AS from_county, to_county
FROM sightings
WINDOW w AS (PARTITION BY voter_id ORDER BY extract_date)
QUALIFY from_county <> to_county
