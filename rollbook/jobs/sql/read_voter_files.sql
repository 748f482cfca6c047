-- The accepted lines of tab-separated files as voter rows.
WITH lines AS (
    SELECT *, try(decode(replace(raw_line::VARCHAR, '\x0D', '')::BLOB)) AS text,
        len(string_split(raw_line::VARCHAR, '\x09'))::INT AS field_count,
        if(contains(filename, '_H_'), 5, 38) AS expected
    FROM extract_lines
    WHERE ends_with(filename, '.txt')
),
accepted AS (
    SELECT string_split(text || repeat(chr(9), expected), chr(9)) AS f, delivery_date
    FROM lines WHERE expected = 38 AND text <> '' AND field_count <= expected
)
SELECT
    f[1] AS county_code,
    f[2] AS voter_id,
    f[3] AS name_last,
    f[4] AS name_suffix,
    f[5] AS name_first,
    f[6] AS name_middle,
    f[7] AS is_suppressed,
    f[8] AS res_address1,
    f[9] AS res_address2,
    f[10] AS res_city,
    f[11] AS res_state,
    f[12] AS res_zipcode,
    f[13] AS mail_address1,
    f[14] AS mail_address2,
    f[15] AS mail_address3,
    f[16] AS mail_city,
    f[17] AS mail_state,
    f[18] AS mail_zipcode,
    f[19] AS mail_country,
    f[20] AS gender,
    f[21] AS race,
    f[22] AS birth_date,
    f[23] AS registration_date,
    f[24] AS party_affiliation,
    f[25] AS precinct,
    f[26] AS precinct_group,
    f[27] AS precinct_split,
    f[28] AS precinct_suffix,
    f[29] AS voter_status,
    f[30] AS cong_dist,
    f[31] AS house_dist,
    f[32] AS senate_dist,
    f[33] AS county_comm_dist,
    f[34] AS school_brd_dist,
    f[35] AS day_phone_area_code,
    f[36] AS day_phone_number,
    f[37] AS day_phone_ext,
    f[38] AS email,
    delivery_date AS extract_date
FROM accepted
