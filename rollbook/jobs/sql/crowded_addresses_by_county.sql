-- The ten street addresses with the most voters in each county.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
buildings AS (
    SELECT county_code, upper(regexp_replace(trim(res_address1, ' '), ' +', ' ', 'g')) AS street,
        left(res_zipcode, 5) AS zip5, count(DISTINCT voter_id) AS voters,
        count(DISTINCT nullif(upper(regexp_replace(trim(res_address2, ' '), ' +', ' ', 'g')), ''))
            AS units
    FROM newest
    GROUP BY ALL
)
SELECT county_code, row_number() OVER (
    PARTITION BY county_code ORDER BY voters DESC, street, zip5 NULLS FIRST
)::INT AS place, street, zip5, voters, units
FROM buildings
WHERE voters > 2 AND street NOT IN ('', '*')
QUALIFY place <= 10
