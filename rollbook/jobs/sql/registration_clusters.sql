-- Ids joined by chains of a shared birth date with both names or a personal email.
WITH RECURSIVE tidied AS (
    SELECT DISTINCT upper(regexp_replace(trim(name_last, ' '), ' +', ' ', 'g')) AS name_last,
        upper(regexp_replace(trim(name_first, ' '), ' +', ' ', 'g')) AS name_first,
        upper(regexp_replace(trim(email, ' '), ' +', ' ', 'g')) AS email,
        birth_date, voter_id
    FROM voter
    WHERE voter_id <> ''
        AND try_strptime(regexp_extract(birth_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE
            IS NOT NULL
),
named AS (
    SELECT * FROM tidied WHERE name_last NOT IN ('', '*') AND name_first NOT IN ('', '*')
),
emailed AS (
    SELECT * FROM tidied WHERE email NOT IN ('', '*')
    QUALIFY count(DISTINCT voter_id) OVER (PARTITION BY email) <= 10
),
links (a, b) AS (
    SELECT x.voter_id, y.voter_id
    FROM named x JOIN named y USING (birth_date, name_last, name_first)
    UNION
    SELECT x.voter_id, y.voter_id FROM emailed x JOIN emailed y USING (birth_date, email)
),
reach (voter_id, other) AS (
    SELECT DISTINCT voter_id, voter_id FROM voter
    UNION
    SELECT voter_id, b FROM reach JOIN links ON a = other
)
SELECT voter_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY ALL HAVING cluster_size > 1
