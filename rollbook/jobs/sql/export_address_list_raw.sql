-- A county's distinct residences in order, with streets as registered.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
residents AS (
    SELECT *, res_address1 AS street
    FROM newest WHERE county_code = 'MAN'
),
entries AS (
    SELECT DISTINCT street || if(res_address2 > ' ', ', ' || res_address2, '') AS res_address,
        street AS res_address1, res_city, if(res_state > ' ', res_state, 'FL') AS res_state,
        res_zipcode
    FROM residents
)
SELECT row_number() OVER (
    ORDER BY res_zipcode NULLS FIRST, res_city NULLS FIRST, res_address NULLS FIRST,
        res_address1 NULLS FIRST, res_state
) AS row_no, *
FROM entries
