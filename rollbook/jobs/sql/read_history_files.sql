-- The accepted lines of tab-separated files as voter_history rows.
WITH lines AS (
    SELECT *, try(decode(replace(raw_line::VARCHAR, '\x0D', '')::BLOB)) AS text,
        len(string_split(raw_line::VARCHAR, '\x09'))::INT AS field_count,
        if(contains(filename, '_H_'), 5, 38) AS expected
    FROM extract_lines
    WHERE ends_with(filename, '.txt')
),
accepted AS (
    SELECT string_split(text || repeat(chr(9), expected), chr(9)) AS f, delivery_date
    FROM lines WHERE expected = 5 AND text <> '' AND field_count <= expected
)
SELECT
    f[1] AS county_code,
    f[2] AS voter_id,
    f[3] AS election_date,
    f[4] AS election_type,
    f[5] AS history_code,
    delivery_date AS extract_date
FROM accepted
