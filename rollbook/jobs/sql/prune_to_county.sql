-- Rows kept and deleted when the roll is shrunk to one county.
WITH listed AS (
    SELECT DISTINCT voter_id, extract_date, true AS stays FROM voter WHERE county_code = 'MAN'
),
fates AS (
    SELECT 'voter' AS table_name, extract_date, county_code,
        coalesce(county_code = 'MAN', true) AS stays
    FROM voter
    UNION ALL
    SELECT 'voter_history', extract_date, county_code, coalesce(stays, false)
    FROM voter_history LEFT JOIN listed USING (voter_id, extract_date)
)
SELECT table_name, extract_date, county_code,
    count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS deleted
FROM fates
GROUP BY ALL
