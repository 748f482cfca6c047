-- Streets with one ZIP code and house number that share half their trigrams.
WITH spellings AS (
    SELECT DISTINCT left(res_zipcode, 5) AS zip5,
        upper(regexp_replace(trim(res_address1, ' '), ' +', ' ', 'g')) AS street
    FROM voter WHERE length(zip5) = 5 AND contains(street, ' ')
),
shingled AS (
    SELECT *, split_part(street, ' ', 1) AS house_number,
        list_distinct([substr(street, n, 3) FOR n IN range(1, length(street) - 1)]) AS grams
    FROM spellings
)
SELECT zip5, a.street AS street_a, b.street AS street_b,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM shingled a JOIN shingled b USING (zip5, house_number)
WHERE a.street < b.street AND similarity >= 0.5
