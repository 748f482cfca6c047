-- Each id's lowest row of the newest snapshot that holds it.
WITH latest AS (
    SELECT * FROM voter QUALIFY extract_date = max(extract_date) OVER (PARTITION BY voter_id)
)
SELECT DISTINCT ON (voter_id) * FROM latest ORDER BY ALL NULLS FIRST
