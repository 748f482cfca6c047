-- Each address of a voter, with its first and last sighting.
WITH addresses (voter_id, address_type, address1, address2, city, state, zipcode, day) AS (
    SELECT voter_id, 'RES', COLUMNS('^res_'), extract_date FROM voter
    UNION ALL
    SELECT voter_id, 'MAIL', COLUMNS('^mail_(address[12]|city|state|zipcode)'), extract_date
    FROM voter
)
SELECT voter_id, first(address_type ORDER BY day, address_type DESC) AS address_type,
    address1, address2, city, state, zipcode, min(day) AS first_instance, max(day) AS last_instance
FROM addresses
GROUP BY ALL
