-- What became of the lines of each county file.
WITH lines AS (
    SELECT *, try(decode(replace(raw_line::VARCHAR, '\x0D', '')::BLOB)) AS text,
        len(string_split(raw_line::VARCHAR, '\x09'))::INT AS field_count,
        if(contains(filename, '_H_'), 5, 38) AS expected
    FROM extract_lines
    WHERE ends_with(filename, '.txt')
)
SELECT delivery_date, filename, if(expected = 5, 'voter_history', 'voter') AS table_name,
    count(*) FILTER (text <> '' AND field_count <= expected) AS loaded,
    count(*) FILTER (text IS NULL OR field_count > expected) AS rejected,
    count(*) FILTER (text = '') AS skipped,
    count(DISTINCT split_part(text, chr(9), 2)) FILTER (text <> '' AND field_count <= expected)
        AS voters
FROM lines
GROUP BY ALL
