-- Each name and birth date of a voter, with its first and last sighting.
WITH sightings AS (
    SELECT voter_id, name_last, name_suffix, name_first, name_middle, gender, race, birth_date,
        registration_date, party_affiliation, day_phone_area_code, day_phone_number,
        day_phone_ext, voter_status,
        min(extract_date) OVER w AS first_instance, max(extract_date) OVER w AS last_instance
    FROM voter
    WINDOW w AS (PARTITION BY voter_id, name_first, name_last, birth_date)
    QUALIFY extract_date = first_instance
)
SELECT DISTINCT ON (voter_id, name_first, name_last, birth_date) *
FROM sightings ORDER BY ALL NULLS FIRST
