-- Unmerged address sightings that lie in no known interval of their address.
WITH merged AS (
    SELECT DISTINCT extract_date
    FROM voter JOIN voter_action_log ON info = strftime(extract_date, 'import_%Y%m%d.db')
    WHERE action = 'MERGE'
),
addresses (voter_id, address_type, address1, address2, city, state, zipcode, day) AS (
    SELECT voter_id, 'RES', COLUMNS('^res_'), extract_date FROM voter
    UNION ALL
    SELECT voter_id, 'MAIL', COLUMNS('^mail_(address[12]|city|state|zipcode)'), extract_date
    FROM voter
),
sightings AS (
    SELECT * RENAME (day AS extract_date) FROM addresses
),
versions AS (
    SELECT [voter_id, address1, address2, city, state, zipcode] AS version,
        min(extract_date) AS first_instance, max(extract_date) AS last_instance
    FROM sightings SEMI JOIN merged USING (extract_date)
    GROUP BY ALL
)
SELECT * EXCLUDE (version)
FROM sightings ANTI JOIN merged USING (extract_date)
LEFT JOIN versions
    ON version IS NOT DISTINCT FROM [voter_id, address1, address2, city, state, zipcode]
WHERE version IS NULL OR extract_date NOT BETWEEN first_instance AND last_instance
