-- Ids joined by chains of homes shared in a snapshot.
WITH RECURSIVE residents AS (
    SELECT DISTINCT voter_id, extract_date,
        upper(regexp_replace(trim(res_address1, ' '), ' +', ' ', 'g')) AS street,
        upper(regexp_replace(trim(coalesce(res_address2, ''), ' '), ' +', ' ', 'g')) AS unit,
        left(coalesce(res_zipcode, ''), 5) AS zip5
    FROM voter WHERE voter_id <> '' AND street NOT IN ('', '*')
),
housed AS (
    SELECT * FROM residents
    QUALIFY count(*) OVER (PARTITION BY extract_date, street, unit, zip5) <= 10
),
links (a, b) AS (
    SELECT DISTINCT x.voter_id, y.voter_id
    FROM housed x JOIN housed y USING (extract_date, street, unit, zip5)
),
reach (voter_id, other) AS (
    SELECT DISTINCT voter_id, voter_id FROM voter
    UNION
    SELECT voter_id, b FROM reach JOIN links ON a = other
)
SELECT voter_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
