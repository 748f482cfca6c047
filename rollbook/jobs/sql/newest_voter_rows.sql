-- Each id's rows of the newest snapshot that holds it.
SELECT * FROM voter QUALIFY extract_date = max(extract_date) OVER (PARTITION BY voter_id)
