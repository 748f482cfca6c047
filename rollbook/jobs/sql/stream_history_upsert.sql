-- Each voter and election's distinct rows of the newest snapshot that holds the pair.
SELECT DISTINCT * FROM voter_history
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY voter_id, election_date)
