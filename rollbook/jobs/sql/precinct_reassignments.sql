-- Voters whose precinct changed while their residence stayed.
WITH roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
),
calendar AS (
    SELECT extract_date, row_number() OVER w AS place,
        lag(extract_date) OVER w AS prev_date, lead(extract_date) OVER w AS next_date
    FROM (SELECT DISTINCT extract_date FROM voter)
    WINDOW w AS (ORDER BY extract_date)
)
SELECT b.extract_date, b.county_code, a.precinct AS old_precinct, b.precinct AS new_precinct,
    count(*) AS voters,
    count(*) FILTER (
        [a.cong_dist, a.house_dist, a.senate_dist]
        IS DISTINCT FROM [b.cong_dist, b.house_dist, b.senate_dist]
    ) AS district_changes
FROM roll b
JOIN calendar c USING (extract_date)
JOIN roll a ON a.voter_id = b.voter_id AND a.extract_date = c.prev_date
WHERE a.precinct <> b.precinct AND trim(b.res_address1, ' ') <> '' AND b.res_address1 <> '*'
    AND [a.county_code, a.res_address1, a.res_address2, a.res_zipcode]
    IS NOT DISTINCT FROM [b.county_code, b.res_address1, b.res_address2, b.res_zipcode]
GROUP BY ALL
