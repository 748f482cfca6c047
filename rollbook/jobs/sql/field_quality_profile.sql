-- Missing, padded and over-long values per snapshot and field.
WITH widths (field_name, width) AS (
    VALUES ('county_code', 3), ('voter_id', 10), ('name_last', 30), ('name_suffix', 5),
        ('name_first', 30), ('name_middle', 30), ('is_suppressed', 1), ('res_address1', 50),
        ('res_address2', 40), ('res_city', 40), ('res_state', 2), ('res_zipcode', 10),
        ('mail_address1', 40), ('mail_address2', 40), ('mail_address3', 40), ('mail_city', 40),
        ('mail_state', 2), ('mail_zipcode', 12), ('mail_country', 40), ('gender', 1), ('race', 1),
        ('birth_date', 10), ('registration_date', 10), ('party_affiliation', 3), ('precinct', 6),
        ('precinct_group', 3), ('precinct_split', 6), ('precinct_suffix', 3), ('voter_status', 3),
        ('cong_dist', 3), ('house_dist', 3), ('senate_dist', 3), ('county_comm_dist', 3),
        ('school_brd_dist', 2), ('day_phone_area_code', 3), ('day_phone_number', 7),
        ('day_phone_ext', 4), ('email', 100)
),
cells AS (
    SELECT *, trim(value, ' ') AS trimmed
    FROM voter UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (extract_date))))
)
SELECT extract_date, field_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (value <> '' AND trimmed = '') AS space_values,
    count(*) FILTER (trimmed <> '' AND trimmed <> value) AS padded_values,
    count(*) FILTER (length(value) > width) AS over_width,
    max(length(value))::INT AS max_length, count(DISTINCT value) AS distinct_values
FROM cells JOIN widths USING (field_name)
GROUP BY ALL
