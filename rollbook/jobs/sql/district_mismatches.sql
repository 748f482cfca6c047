-- Voters whose district differs from the majority of their precinct split.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
present AS (
    SELECT DISTINCT ON (voter_id) * FROM newest ORDER BY ALL NULLS FIRST
),
assigned AS (
    SELECT voter_id, district_type, county_code, precinct, precinct_split, district,
        mode(district) OVER w AS expected_district, count(*) OVER w AS split_voters
    FROM present UNPIVOT (district FOR district_type IN (COLUMNS('_dist$')))
    WHERE county_code <> '' AND precinct <> '' AND precinct_split <> '' AND district <> ''
    WINDOW w AS (PARTITION BY district_type, county_code, precinct, precinct_split)
)
SELECT * FROM assigned
QUALIFY district <> expected_district
    AND split_voters < 2 * count(*) FILTER (district = expected_district)
        OVER (PARTITION BY district_type, county_code, precinct, precinct_split)
