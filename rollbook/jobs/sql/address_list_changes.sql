WITH snapshots AS (
  SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
  FROM (SELECT DISTINCT extract_date FROM voter)
), listed AS (
  SELECT extract_date, county_code,
    res_address1 || CASE WHEN res_address2 > ' ' THEN ', ' || res_address2 ELSE '' END
      AS res_address,
    res_address1, res_city, CASE WHEN res_state > ' ' THEN res_state ELSE 'FL' END AS res_state,
    res_zipcode
  FROM voter WHERE county_code <> ''
), inherited AS (
  SELECT listed.* REPLACE (next_date AS extract_date)
  FROM listed JOIN snapshots USING (extract_date) WHERE next_date IS NOT NULL
)
SELECT *, 'added' AS change_type FROM (FROM listed EXCEPT FROM inherited)
UNION ALL
SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM listed)
