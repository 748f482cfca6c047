WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([
    concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
    FOR i IN range(1, greatest(len(words) - 4, 1) + 1)
  ]) AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
  SELECT o.doc_id, other
  FROM overlap o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION
  SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, n_shingles,
  (SELECT min(reached) FROM reach r WHERE r.doc_id = s.doc_id) AS component_id,
  (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
