-- The two files that each county owes to each delivery.
WITH counties AS (
    SELECT code AS county_code FROM code_lookup WHERE field_name = 'county_code'
),
published AS (
    SELECT DISTINCT site, delivery, left(folder, 8) AS stamp
    FROM listing_pages WHERE regexp_full_match(folder, '\d{8}_Voter(Detail|History)/')
),
kinds (kind, ending, infix) AS (
    VALUES ('voter', '_VoterDetail/', '_'), ('history', '_VoterHistory/', '_H_')
),
due AS (
    SELECT *, county_code || infix || stamp || '.txt' AS filename FROM published, counties, kinds
)
SELECT site, delivery, county_code, kind, filename,
    site || '/download/' || delivery || '/' || stamp || ending || filename AS url,
    stored_at IS NOT NULL AS held
FROM due LEFT JOIN held_files USING (site, delivery, filename)
