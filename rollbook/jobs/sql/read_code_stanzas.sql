-- Code records, found by walking down the lines of each file.
WITH RECURSIVE files AS (
    SELECT file_id, filename,
        string_split(regexp_replace(replace(body, chr(13), ''), '\n$', ''), chr(10)) AS lines
    FROM code_texts
),
walk (file_id, place) AS (
    SELECT file_id, 1 FROM files
    UNION ALL
    SELECT file_id, place + if(lines[place] = '', 1, 3)
    FROM walk JOIN files USING (file_id) WHERE place < len(lines)
)
SELECT file_id, filename, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT AS record_no,
    lines[place] AS code, lines[place + 2] AS definition
FROM walk JOIN files USING (file_id)
WHERE lines[place] <> '' AND place + 2 <= len(lines)
