-- Each id's newest rows, flagged with the next snapshot if there is one.
WITH calendar AS (
    SELECT extract_date, row_number() OVER w AS place,
        lag(extract_date) OVER w AS prev_date, lead(extract_date) OVER w AS next_date
    FROM (SELECT DISTINCT extract_date FROM voter)
    WINDOW w AS (ORDER BY extract_date)
),
master AS (
    SELECT * FROM voter QUALIFY extract_date = max(extract_date) OVER (PARTITION BY voter_id)
)
SELECT master.* REPLACE (
    CASE WHEN next_date IS NULL OR starts_with(voter_status, 'PURGED') THEN voter_status
        ELSE 'PURGED ' || next_date END AS voter_status
)
FROM master JOIN calendar USING (extract_date)
