-- The listed files that are not held yet.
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
SELECT DISTINCT site, delivery, folder, href AS filename,
    site || '/download/' || delivery || '/' || folder || href AS url
FROM links
WHERE NOT is_folder
    AND (site, delivery, href) NOT IN (SELECT (site, delivery, filename) FROM held_files)
    AND (folder = '' OR (site, delivery, folder) IN (
        SELECT (site, delivery, href) FROM links WHERE folder = '' AND is_folder
    ))
