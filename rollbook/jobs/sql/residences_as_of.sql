-- The residences whose first and last sightings enclose a day.
WITH versions AS (
    SELECT voter_id, COLUMNS('^res_'),
        min(extract_date) AS first_instance, max(extract_date) AS last_instance
    FROM voter GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY voter_id)::INT AS candidates
FROM versions
WHERE DATE '2019-02-19' BETWEEN first_instance AND last_instance
