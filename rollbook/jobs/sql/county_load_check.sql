-- A verdict on every listed county in every snapshot.
WITH counties AS (
    SELECT code AS county_code FROM code_lookup WHERE field_name = 'county_code'
),
dates AS (
    SELECT extract_date FROM voter UNION SELECT extract_date FROM voter_history
),
roll AS (
    SELECT extract_date, county_code, count(*) AS lines, count(DISTINCT voter_id) AS ids
    FROM voter GROUP BY ALL
),
history AS (
    SELECT extract_date, county_code, count(*) AS records FROM voter_history GROUP BY ALL
),
counts AS (
    SELECT extract_date, county_code, coalesce(lines, 0) AS voter_rows, coalesce(ids, 0) AS voters,
        coalesce(records, 0) AS history_rows,
        median(coalesce(ids, 0)::DOUBLE) OVER (PARTITION BY county_code) AS usual_voters
    FROM (SELECT * FROM dates, counties)
    LEFT JOIN roll USING (extract_date, county_code)
    LEFT JOIN history USING (extract_date, county_code)
)
SELECT *,
    CASE WHEN voter_rows = 0 THEN 'missing'
        WHEN voters < usual_voters / 2 THEN 'short'
        WHEN voter_rows >= 1.5 * voters THEN 'doubled'
        WHEN history_rows = 0 THEN 'no_history'
        ELSE 'ok' END AS verdict
FROM counts
