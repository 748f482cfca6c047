-- How many ids of each intake are listed and active in each later snapshot.
WITH cohorts AS (
    SELECT voter_id, min(extract_date) AS cohort_date FROM voter GROUP BY ALL
),
sightings AS (
    SELECT voter_id, extract_date, count(*) FILTER (voter_status = 'ACT') AS active_rows
    FROM voter GROUP BY ALL
)
SELECT cohort_date, extract_date, count(*) AS cohort_size, count(active_rows) AS listed,
    count(*) FILTER (active_rows > 0) AS active, count(active_rows) / count(*) AS retention
FROM cohorts
JOIN (SELECT DISTINCT extract_date FROM voter) ON extract_date >= cohort_date
LEFT JOIN sightings USING (voter_id, extract_date)
GROUP BY ALL
