-- Residences and mailing addresses with their use counts.
WITH uses (kind, voter_id, address1, address2, address3, city, state, zipcode, country) AS (
    SELECT 'home', voter_id, res_address1, res_address2, '', res_city, res_state, res_zipcode, 'USA'
    FROM voter WHERE extract_date = DATE '2019-08-13'
    UNION ALL
    SELECT 'mail', voter_id, COLUMNS('^mail_') FROM voter WHERE extract_date = DATE '2019-08-13'
),
counted AS (
    SELECT count(*) AS instances, * EXCLUDE (voter_id),
        min(voter_id) AS minvoterid, max(voter_id) AS maxvoterid
    FROM uses
    WHERE address1 || address2 || address3 <> ''
    GROUP BY ALL
)
SELECT * REPLACE (
    regexp_replace(trim(address1, ' '), ' +', ' ', 'g') AS address1,
    regexp_replace(trim(address2, ' '), ' +', ' ', 'g') AS address2,
    regexp_replace(trim(address3, ' '), ' +', ' ', 'g') AS address3,
    regexp_replace(trim(city, ' '), ' +', ' ', 'g') AS city
)
FROM (SELECT DISTINCT * EXCLUDE (kind) FROM counted)
