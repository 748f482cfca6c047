-- Each id's rows of the seed snapshot, or else of the newest snapshot that holds it.
SELECT * FROM voter_history
QUALIFY 1 = rank() OVER (
    PARTITION BY voter_id ORDER BY extract_date = DATE '2018-11-13' DESC, extract_date DESC
)
