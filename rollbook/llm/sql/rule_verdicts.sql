WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
      AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
    unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, len(words) - 1)])
      AS phrase
  FROM texts
), repeated AS (
  SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT word_no) AS n
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word_no FROM repeated)
  GROUP BY doc_id
), measured AS (
  SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless_words,
    len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
    len(lines) AS n_lines,
    coalesce(list_sum([length(line) FOR line IN lines]), 0) AS line_chars,
    coalesce(list_sum([length(line) FOR line IN list_distinct(lines)]), 0) AS unique_chars,
    len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦]')]) AS n_bullet_lines,
    len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
  FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
  SELECT *, [
    n_words < 50,
    100 * n_repeat_words > 50 * n_words,
    n_words > 100000,
    word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
    100 * n_symbols > 10 * n_words,
    100 * n_letterless_words > 20 * n_words,
    100 * (line_chars - unique_chars) > 30 * line_chars,
    100 * n_capitals > 50 * word_chars,
    100 * n_bullet_lines > 90 * n_lines,
    100 * n_ellipsis_lines > 30 * n_lines
  ] AS fails
  FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  fails[1] OR fails[2] AS base_failed,
  NOT (base_failed OR list_bool_or(fails[4:8])) AS kept,
  list_sum([fails[i + 1]::INTEGER << i FOR i IN range(10)])::BIGINT AS failed_bits
FROM judged
