-- Present ids with one birth date, one name equal and the other one edit apart. The edit is spelt
-- out because levenshtein() counts bytes here.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
present AS (
    SELECT DISTINCT ON (voter_id) * FROM newest ORDER BY ALL NULLS FIRST
),
tidied AS (
    SELECT DISTINCT upper(regexp_replace(trim(name_last, ' '), ' +', ' ', 'g')) AS name_last,
        upper(regexp_replace(trim(name_first, ' '), ' +', ' ', 'g')) AS name_first,
        birth_date, voter_id
    FROM present
    WHERE voter_id <> ''
        AND try_strptime(regexp_extract(birth_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE
            IS NOT NULL
),
named AS (
    SELECT * FROM tidied WHERE name_last NOT IN ('', '*') AND name_first NOT IN ('', '*')
),
pairs AS (
    SELECT a.voter_id AS voter_id_a, b.voter_id AS voter_id_b, birth_date,
        if(a.name_last = b.name_last, 'name_first', 'name_last') AS differing_field,
        if(a.name_last = b.name_last, a.name_first, a.name_last) AS value_a,
        if(a.name_last = b.name_last, b.name_first, b.name_last) AS value_b
    FROM named a JOIN named b USING (birth_date)
    WHERE a.voter_id < b.voter_id AND (a.name_last = b.name_last) <> (a.name_first = b.name_first)
)
SELECT * FROM pairs
WHERE list_bool_or([
    left(value_a, n) = left(value_b, n) AND (
        substr(value_a, n + 2) = substr(value_b, n + 2)
        OR substr(value_a, n + 1) = substr(value_b, n + 2)
        OR substr(value_a, n + 2) = substr(value_b, n + 1)
    )
    FOR n IN range(least(length(value_a), length(value_b)) + 1)
])
