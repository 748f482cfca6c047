-- Every voter row, flagged if no earlier snapshot has its id.
SELECT extract_date, voter_id, county_code, name_last, name_first, registration_date,
    extract_date = min(extract_date) OVER (PARTITION BY voter_id) AS is_new
FROM voter
