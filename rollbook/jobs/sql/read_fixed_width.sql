-- The accepted lines of fixed-width files as voter rows.
WITH lines AS (
    SELECT delivery_date, try(decode(replace(raw_line::VARCHAR, '\x0D', '')::BLOB)) AS text
    FROM extract_lines WHERE ends_with(filename, '.dat')
)
SELECT
    rtrim(text[1:3], ' ') AS county_code,
    rtrim(text[4:13], ' ') AS voter_id,
    rtrim(text[14:43], ' ') AS name_last,
    rtrim(text[44:48], ' ') AS name_suffix,
    rtrim(text[49:78], ' ') AS name_first,
    rtrim(text[79:108], ' ') AS name_middle,
    rtrim(text[109:109], ' ') AS is_suppressed,
    rtrim(text[110:159], ' ') AS res_address1,
    rtrim(text[160:199], ' ') AS res_address2,
    rtrim(text[200:239], ' ') AS res_city,
    rtrim(text[240:241], ' ') AS res_state,
    rtrim(text[242:251], ' ') AS res_zipcode,
    rtrim(text[252:291], ' ') AS mail_address1,
    rtrim(text[292:331], ' ') AS mail_address2,
    rtrim(text[332:371], ' ') AS mail_address3,
    rtrim(text[372:411], ' ') AS mail_city,
    rtrim(text[412:413], ' ') AS mail_state,
    rtrim(text[414:425], ' ') AS mail_zipcode,
    rtrim(text[426:465], ' ') AS mail_country,
    rtrim(text[466:466], ' ') AS gender,
    rtrim(text[467:467], ' ') AS race,
    rtrim(text[468:477], ' ') AS birth_date,
    rtrim(text[478:487], ' ') AS registration_date,
    rtrim(text[488:490], ' ') AS party_affiliation,
    rtrim(text[491:496], ' ') AS precinct,
    rtrim(text[497:499], ' ') AS precinct_group,
    rtrim(text[500:505], ' ') AS precinct_split,
    rtrim(text[506:508], ' ') AS precinct_suffix,
    rtrim(text[509:511], ' ') AS voter_status,
    rtrim(text[512:514], ' ') AS cong_dist,
    rtrim(text[515:517], ' ') AS house_dist,
    rtrim(text[518:520], ' ') AS senate_dist,
    rtrim(text[521:523], ' ') AS county_comm_dist,
    rtrim(text[524:525], ' ') AS school_brd_dist,
    rtrim(text[526:528], ' ') AS day_phone_area_code,
    rtrim(text[529:535], ' ') AS day_phone_number,
    rtrim(text[536:539], ' ') AS day_phone_ext,
    rtrim(text[540:639], ' ') AS email,
    delivery_date AS extract_date
FROM lines
WHERE text <> ''
