-- The history of the ids that the same snapshot lists in one county.
SELECT *
FROM voter_history
SEMI JOIN (SELECT * FROM voter WHERE county_code = 'MAN') USING (voter_id, extract_date)
