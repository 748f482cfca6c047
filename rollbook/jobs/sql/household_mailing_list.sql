-- One postal address per household of active, unsuppressed voters.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
present AS (
    SELECT DISTINCT ON (voter_id) * FROM newest ORDER BY ALL NULLS FIRST
),
tidied AS (
    SELECT voter_id,
        upper(regexp_replace(trim(coalesce(COLUMNS('^(res|mail)_'), ''), ' '), ' +', ' ', 'g'))
    FROM present
    WHERE voter_status = 'ACT'
        AND voter_id NOT IN (SELECT voter_id FROM newest WHERE is_suppressed = 'Y')
),
chosen (voter_id, address1, address2, address3, city, region, postcode, land) AS (
    SELECT voter_id, COLUMNS('^mail_')
    FROM tidied WHERE mail_address1 || mail_address2 || mail_address3 <> ''
    UNION ALL
    SELECT voter_id, res_address1, res_address2, '', res_city, res_state, res_zipcode, ''
    FROM tidied WHERE mail_address1 || mail_address2 || mail_address3 = ''
)
SELECT address1, address2, address3, city,
    if(domestic AND region = '', 'FL', region) AS state,
    if(domestic, left(postcode, 5), postcode) AS zipcode, if(domestic, 'USA', land) AS country,
    count(*) AS voters, min(voter_id) AS addressee_id
FROM (SELECT *, land IN ('', 'USA', 'UNITED STATES') AS domestic FROM chosen)
WHERE address1 || address2 || address3 <> ''
GROUP BY ALL
