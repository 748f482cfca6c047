-- Present ids that share both names and the birth date.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
tidied AS (
    SELECT DISTINCT upper(regexp_replace(trim(name_last, ' '), ' +', ' ', 'g')) AS name_last,
        upper(regexp_replace(trim(name_first, ' '), ' +', ' ', 'g')) AS name_first,
        birth_date, voter_id
    FROM newest
    WHERE voter_id <> ''
        AND try_strptime(regexp_extract(birth_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE
            IS NOT NULL
),
named AS (
    SELECT * FROM tidied WHERE name_last NOT IN ('', '*') AND name_first NOT IN ('', '*')
)
SELECT *, min(voter_id) OVER w AS lowest_id, count(*) OVER w AS group_size
FROM named
WINDOW w AS (PARTITION BY name_last, name_first, birth_date)
QUALIFY group_size > 1
