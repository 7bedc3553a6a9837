-- Each author's word shares beside the baseline author's, words cut to their first [a-z'] run.
WITH base AS (
  SELECT author FROM book_lines GROUP BY ALL ORDER BY count(*) DESC, author LIMIT 1
), toks AS (
  SELECT author, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS w FROM book_lines
), kept AS (
  SELECT author, nullif(regexp_extract(w, '[a-z'']+', 0), '') AS word FROM toks WHERE w NOT IN (SELECT word FROM stop_list)
), c AS (
  SELECT author, word, count(*) AS n FROM kept GROUP BY ALL
), shares AS (
  SELECT author, word, n / sum(n) OVER (PARTITION BY author) AS proportion FROM c
), b AS (
  SELECT word, proportion AS baseline FROM shares WHERE author = (SELECT author FROM base)
), others AS (
  SELECT DISTINCT author FROM book_lines WHERE author <> (SELECT author FROM base)
), o AS (
  SELECT * FROM shares WHERE author <> (SELECT author FROM base)
), grid AS (
  SELECT b.word, b.baseline, others.author FROM b CROSS JOIN others
)
SELECT coalesce(o.word, grid.word) AS word, coalesce(o.author, grid.author) AS author, o.proportion, grid.baseline
FROM o FULL JOIN grid ON o.author = grid.author AND o.word IS NOT DISTINCT FROM grid.word
