-- Each precinct of a voter, with its districts and its first and last sighting.
WITH sightings AS (
    SELECT voter_id, precinct, precinct_group, precinct_split, precinct_suffix,
        COLUMNS('_dist$'),
        min(extract_date) OVER w AS first_instance, max(extract_date) OVER w AS last_instance
    FROM voter
    WINDOW w AS (PARTITION BY voter_id, precinct, precinct_group, precinct_split)
    QUALIFY extract_date = first_instance
)
SELECT DISTINCT ON (voter_id, precinct, precinct_group, precinct_split) *
FROM sightings ORDER BY ALL NULLS FIRST
