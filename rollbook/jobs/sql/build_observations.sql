-- Versions and voters per table of sightings and interval.
WITH addresses (voter_id, address_type, address1, address2, city, state, zipcode, day) AS (
    SELECT voter_id, 'RES', COLUMNS('^res_'), extract_date FROM voter
    UNION ALL
    SELECT voter_id, 'MAIL', COLUMNS('^mail_(address[12]|city|state|zipcode)'), extract_date
    FROM voter
),
versions (table_name, voter_id, first_instance, last_instance) AS (
    SELECT 'voter_person', voter_id, min(extract_date), max(extract_date)
    FROM voter GROUP BY voter_id, name_first, name_last, birth_date
    UNION ALL
    SELECT 'voter_districts', voter_id, min(extract_date), max(extract_date)
    FROM voter GROUP BY voter_id, precinct, precinct_group, precinct_split
    UNION ALL
    SELECT 'voter_address', voter_id, min(day), max(day)
    FROM addresses GROUP BY voter_id, address1, address2, city, state, zipcode
)
SELECT table_name, first_instance, last_instance,
    count(*) AS versions, count(DISTINCT voter_id) AS voters
FROM versions
GROUP BY ALL
