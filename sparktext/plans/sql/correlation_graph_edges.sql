-- Section-correlation pairs above 0.15.
WITH book AS (
  SELECT book_id FROM book_lines GROUP BY ALL ORDER BY count(*) DESC, book_id LIMIT 1
), toks AS (
  SELECT (line_no // 10) AS section, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word
  FROM book_lines WHERE book_id = (SELECT book_id FROM book) AND line_no // 10 > 0
), kept AS (
  SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_list)
), common AS (
  SELECT word FROM kept GROUP BY ALL HAVING count(*) >= 20
), d AS (
  SELECT DISTINCT section, word FROM kept WHERE word IN (SELECT word FROM common)
), per AS (
  SELECT word, count(*) AS na FROM d GROUP BY ALL
), co AS (
  SELECT a.word AS item1, b.word AS item2, count(*) AS nab FROM d a JOIN d b ON a.section = b.section AND a.word <> b.word
  GROUP BY ALL
), nn AS (SELECT count(DISTINCT section)::DOUBLE AS n FROM d), phi AS (
  SELECT a.word AS item1, b.word AS item2,
         CASE WHEN a.na * (nn.n - a.na) * b.na * (nn.n - b.na) > 0 THEN
           (nn.n * coalesce(co.nab, 0) - a.na * b.na) / sqrt(a.na * (nn.n - a.na) * b.na * (nn.n - b.na)) END AS correlation
  FROM per a JOIN per b ON a.word <> b.word CROSS JOIN nn
  LEFT JOIN co ON co.item1 = a.word AND co.item2 = b.word
)
SELECT item1, item2, correlation FROM phi WHERE correlation > 0.15
