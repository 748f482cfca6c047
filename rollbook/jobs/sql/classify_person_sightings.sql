-- What each sighting of an unmerged snapshot would do to the person table.
WITH merged AS (
    SELECT DISTINCT extract_date
    FROM voter JOIN voter_action_log ON info = strftime(extract_date, 'import_%Y%m%d.db')
    WHERE action = 'MERGE'
),
versions AS (
    SELECT [voter_id, name_first, name_last, birth_date] AS version,
        min(extract_date) AS first_instance, max(extract_date) AS last_instance
    FROM voter SEMI JOIN merged USING (extract_date)
    GROUP BY ALL
)
SELECT DISTINCT voter_id, name_first, name_last, birth_date, extract_date,
    CASE WHEN voter_id NOT IN (SELECT version[1] FROM versions) THEN 'new_voter'
        WHEN version IS NULL THEN 'new_version'
        WHEN extract_date < first_instance THEN 'before'
        WHEN extract_date > last_instance THEN 'after'
        ELSE 'covered' END AS outcome,
    first_instance, last_instance
FROM voter ANTI JOIN merged USING (extract_date)
LEFT JOIN versions ON version IS NOT DISTINCT FROM [voter_id, name_first, name_last, birth_date]
