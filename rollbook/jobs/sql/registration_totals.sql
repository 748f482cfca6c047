-- Voters per snapshot by every subset of county, party and status.
WITH roll AS (
    SELECT DISTINCT ON (voter_id, extract_date) * FROM voter ORDER BY ALL NULLS FIRST
)
SELECT extract_date, county_code, party_affiliation, voter_status,
    grouping(county_code) = 1 AS all_counties, grouping(party_affiliation) = 1 AS all_parties,
    grouping(voter_status) = 1 AS all_statuses, count(*) AS voters
FROM roll
GROUP BY extract_date, CUBE (county_code, party_affiliation, voter_status)
