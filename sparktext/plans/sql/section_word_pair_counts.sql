-- Sections of the longest book containing both words, per ordered pair of distinct non-stop words.
WITH book AS (
  SELECT book_id FROM book_lines GROUP BY ALL ORDER BY count(*) DESC, book_id LIMIT 1
), toks AS (
  SELECT (line_no // 10) AS section, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word
  FROM book_lines WHERE book_id = (SELECT book_id FROM book) AND line_no // 10 > 0
), kept AS (
  SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_list)
), d AS (SELECT DISTINCT section, word FROM kept)
SELECT a.word AS item1, b.word AS item2, count(*)::BIGINT AS n
FROM d a JOIN d b ON a.section = b.section AND a.word <> b.word GROUP BY ALL
