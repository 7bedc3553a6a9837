-- Words just before the most frequent second word of stop-free bigrams, per book.
WITH w AS (
  SELECT book_id, regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM book_lines
), pairs AS (
  SELECT book_id, ws[i] AS word1, ws[i + 1] AS word2 FROM w, range(1, len(ws)) AS r(i) WHERE len(ws) >= 2
), kept AS (
  SELECT * FROM pairs WHERE word1 NOT IN (SELECT word FROM stop_list) AND word2 NOT IN (SELECT word FROM stop_list)
), target AS (
  SELECT word2 FROM kept GROUP BY ALL ORDER BY count(*) DESC, word2 LIMIT 1
)
SELECT book_id, word1, count(*)::BIGINT AS n FROM kept WHERE word2 = (SELECT word2 FROM target) GROUP BY ALL
