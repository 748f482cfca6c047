-- Each voter row's codes with their labels.
SELECT voter_id, extract_date,
    county_code,
    (SELECT definition FROM code_lookup
        WHERE field_name = 'county_code' AND code = county_code) AS county_label,
    party_affiliation,
    (SELECT definition FROM code_lookup
        WHERE field_name = 'party_affiliation' AND code = party_affiliation) AS party_label,
    race,
    (SELECT definition FROM code_lookup
        WHERE field_name = 'race' AND code = race) AS race_label,
    gender,
    (SELECT definition FROM code_lookup
        WHERE field_name = 'gender' AND code = gender) AS gender_label,
    voter_status,
    (SELECT definition FROM code_lookup
        WHERE field_name = 'voter_status' AND code = voter_status) AS status_label
FROM voter
