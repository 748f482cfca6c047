-- Ids with several rows in one snapshot.
SELECT extract_date, voter_id, count(*) AS row_count, count(DISTINCT v) AS distinct_rows,
    count(DISTINCT county_code) AS counties
FROM voter v
GROUP BY ALL
HAVING row_count > 1
