-- The balance of each county's roll between consecutive snapshots.
WITH roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
),
calendar AS (
    SELECT extract_date, row_number() OVER w AS place,
        lag(extract_date) OVER w AS prev_date, lead(extract_date) OVER w AS next_date
    FROM (SELECT DISTINCT extract_date FROM voter)
    WINDOW w AS (ORDER BY extract_date)
),
earlier AS (
    SELECT voter_id, county_code, next_date AS day FROM roll JOIN calendar USING (extract_date)
),
later AS (
    SELECT voter_id, county_code, extract_date AS day FROM roll
),
entries AS (
    SELECT a.day, a.county_code, true AS opens, b.voter_id IS NULL AS alone,
        a.county_code IS DISTINCT FROM b.county_code AS moved
    FROM earlier a LEFT JOIN later b ON a.voter_id = b.voter_id AND a.day = b.day
    UNION ALL
    SELECT b.day, b.county_code, false, a.voter_id IS NULL,
        a.county_code IS DISTINCT FROM b.county_code
    FROM later b LEFT JOIN earlier a ON a.voter_id = b.voter_id AND a.day = b.day
)
SELECT day AS extract_date, county_code,
    count(*) FILTER (opens) AS opening,
    count(*) FILTER (NOT opens AND alone) AS added,
    count(*) FILTER (opens AND alone) AS dropped,
    count(*) FILTER (NOT opens AND NOT alone AND moved) AS moved_in,
    count(*) FILTER (opens AND NOT alone AND moved) AS moved_out,
    count(*) FILTER (NOT opens) AS closing
FROM entries
WHERE day > (SELECT min(extract_date) FROM voter)
GROUP BY ALL
