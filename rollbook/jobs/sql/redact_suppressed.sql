-- All voter rows, with the personal fields of suppressed voters withheld.
WITH protected AS (
    SELECT voter_id FROM voter WHERE upper(trim(is_suppressed, ' ')) = 'Y'
)
SELECT * FROM voter ANTI JOIN protected USING (voter_id)
UNION ALL
SELECT * REPLACE (
    'Y' AS is_suppressed, '*' AS name_last, '*' AS name_suffix, '*' AS name_first,
    '*' AS name_middle, '*' AS res_address1, '*' AS res_address2, '*' AS res_city,
    '*' AS res_state, '*' AS res_zipcode, '*' AS mail_address1, '*' AS mail_address2,
    '*' AS mail_address3, '*' AS mail_city, '*' AS mail_state, '*' AS mail_zipcode,
    '*' AS mail_country, '*' AS birth_date, '*' AS day_phone_area_code, '*' AS day_phone_number,
    '*' AS day_phone_ext, '*' AS email
)
FROM voter SEMI JOIN protected USING (voter_id)
