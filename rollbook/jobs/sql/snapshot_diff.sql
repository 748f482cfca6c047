-- Voters who are new or have changed county since the previous snapshot.
WITH earlier AS (
    SELECT voter_id, name_last AS prev_name_last, county_code AS prev_county_code
    FROM voter WHERE extract_date = DATE '2019-07-09'
)
SELECT voter_id, county_code, name_last, prev_name_last, prev_county_code
FROM voter LEFT JOIN earlier USING (voter_id)
WHERE extract_date = DATE '2019-08-13'
    AND (prev_county_code IS NULL OR prev_county_code <> county_code)
