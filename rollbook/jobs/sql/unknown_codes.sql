-- Code values that the lookup does not list.
WITH codes AS (
    SELECT 'voter' AS table_name, field_name, code, voter_id, extract_date
    FROM voter UNPIVOT INCLUDE NULLS (
        code FOR field_name IN (county_code, party_affiliation, race, gender, voter_status)
    )
    UNION ALL
    SELECT 'voter_history', field_name, code, voter_id, extract_date
    FROM voter_history UNPIVOT INCLUDE NULLS (code FOR field_name IN (county_code, history_code))
)
SELECT table_name, field_name, code, count(*) AS row_count, count(DISTINCT voter_id) AS voters,
    min(extract_date) AS first_seen, max(extract_date) AS last_seen
FROM codes ANTI JOIN code_lookup USING (field_name, code)
GROUP BY ALL
