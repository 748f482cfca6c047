-- The file and folder links of each stored listing, in text order.
WITH found AS (
    SELECT * EXCLUDE (hrefs), unnest(hrefs) AS href, generate_subscripts(hrefs, 1) AS place
    FROM (
        SELECT * EXCLUDE (html), regexp_extract_all(html, '<li><a href="([^"]*)"', 1) AS hrefs
        FROM listing_pages
    )
),
links AS (
    SELECT *, ends_with(href, '/') AS is_folder
    FROM found WHERE href <> '' AND NOT (is_folder AND starts_with(href, '/download/'))
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS link_no,
    href, is_folder
FROM links
