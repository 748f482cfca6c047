-- The lines that cannot be loaded, with their place and the reason.
WITH lines AS (
    SELECT *, try(decode(replace(raw_line::VARCHAR, '\x0D', '')::BLOB)) AS text,
        len(string_split(raw_line::VARCHAR, '\x09'))::INT AS field_count,
        if(contains(filename, '_H_'), 5, 38) AS expected
    FROM extract_lines
    WHERE ends_with(filename, '.txt')
)
SELECT line_id, delivery_date, filename,
    row_number() OVER (PARTITION BY delivery_date, filename ORDER BY line_id) AS line_no,
    if(text IS NULL, 'bad_utf8', 'too_many_fields') AS reason, field_count
FROM lines
QUALIFY text IS NULL OR field_count > expected
