-- The precinct intervals that unmerged snapshots stretch.
WITH merged AS (
    SELECT DISTINCT extract_date
    FROM voter JOIN voter_action_log ON info = strftime(extract_date, 'import_%Y%m%d.db')
    WHERE action = 'MERGE'
),
versions AS (
    SELECT [voter_id, precinct, precinct_group, precinct_split] AS version,
        min(extract_date) AS first_instance, max(extract_date) AS last_instance
    FROM voter SEMI JOIN merged USING (extract_date)
    GROUP BY ALL
)
SELECT voter_id, precinct, precinct_group, precinct_split, first_instance, last_instance,
    min(extract_date) AS new_first_instance, max(extract_date) AS new_last_instance
FROM voter
JOIN versions ON version IS NOT DISTINCT FROM [voter_id, precinct, precinct_group, precinct_split]
GROUP BY ALL
HAVING new_first_instance < first_instance OR new_last_instance > last_instance
