-- Size, activity and age of each district's present electorate.
WITH newest AS (
    SELECT * FROM voter WHERE extract_date = (SELECT max(extract_date) FROM voter)
),
present AS (
    SELECT DISTINCT ON (voter_id) * FROM newest ORDER BY ALL NULLS FIRST
),
aged AS (
    SELECT *,
        try_strptime(regexp_extract(birth_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE AS born,
        strftime(extract_date, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT AS span,
        if(span >= 0, span // 10000, NULL) AS age
    FROM present
)
SELECT district_type,
    if(district_type IN ('county_comm_dist', 'school_brd_dist'), county_code, NULL) AS county_code,
    district, count(*) AS voters, count(*) FILTER (voter_status = 'ACT') AS active,
    count(*) FILTER (age < 30) AS under_30, count(*) FILTER (age >= 65) AS from_65,
    median(age::DOUBLE) AS median_age
FROM aged UNPIVOT (district FOR district_type IN (COLUMNS('_dist$')))
WHERE district <> ''
GROUP BY 1, 2, 3
