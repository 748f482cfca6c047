-- Voter rows per snapshot, county and status.
SELECT extract_date, county_code, voter_status, count(*) AS voters FROM voter GROUP BY ALL
