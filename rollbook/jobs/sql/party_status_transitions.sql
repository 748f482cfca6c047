-- Passages between parties and between statuses in consecutive snapshots.
WITH roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
),
calendar AS (
    SELECT extract_date, row_number() OVER w AS place,
        lag(extract_date) OVER w AS prev_date, lead(extract_date) OVER w AS next_date
    FROM (SELECT DISTINCT extract_date FROM voter)
    WINDOW w AS (ORDER BY extract_date)
),
steps AS (
    SELECT b.extract_date, unnest(['party_affiliation', 'voter_status']) AS field_name,
        unnest([a.party_affiliation, a.voter_status]) AS old_value,
        unnest([b.party_affiliation, b.voter_status]) AS new_value
    FROM roll b
    JOIN calendar c USING (extract_date)
    JOIN roll a ON a.voter_id = b.voter_id AND a.extract_date = c.prev_date
)
SELECT *, voters / sum(voters) OVER (PARTITION BY extract_date, field_name, old_value) AS share
FROM (SELECT *, count(*) AS voters FROM steps GROUP BY ALL)
