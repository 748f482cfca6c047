-- Each field that differs from the same id's previous sighting.
WITH roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
)
SELECT voter_id, extract_date, lag(extract_date) OVER w AS prev_date, field_name,
    lag(new_value) OVER w AS old_value, new_value
FROM roll UNPIVOT INCLUDE NULLS (
    new_value FOR field_name IN (COLUMNS(* EXCLUDE (voter_id, extract_date)))
)
WINDOW w AS (PARTITION BY voter_id, field_name ORDER BY extract_date)
QUALIFY prev_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
