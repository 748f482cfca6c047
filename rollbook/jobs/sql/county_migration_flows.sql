-- Moves between each ordered pair of listed counties.
WITH counties AS (
    SELECT code AS county_code FROM code_lookup WHERE field_name = 'county_code'
),
sightings AS (
    SELECT voter_id, extract_date, min(county_code) AS to_county
    FROM voter SEMI JOIN counties USING (county_code)
    GROUP BY ALL
),
steps AS (
    SELECT voter_id, extract_date, lag(extract_date) OVER w AS prev_date,
        lag(to_county) OVER w AS from_county, to_county
    FROM sightings
    WINDOW w AS (PARTITION BY voter_id ORDER BY extract_date)
    QUALIFY from_county <> to_county
),
flows AS (
    SELECT from_county, to_county, count(*) AS moves, count(DISTINCT voter_id) AS voters
    FROM steps GROUP BY ALL
)
SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves
FROM flows f
LEFT JOIN flows back ON back.from_county = f.to_county AND back.to_county = f.from_county
