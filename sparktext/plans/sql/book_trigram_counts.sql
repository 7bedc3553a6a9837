-- Runs of three adjacent words within a line containing no stop word.
WITH w AS (
  SELECT regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM book_lines
), grams AS (
  SELECT ws[i] AS word1, ws[i + 1] AS word2, ws[i + 2] AS word3
  FROM w, range(1, len(ws) - 1) AS r(i)
  WHERE len(ws) >= 3
)
SELECT word1, word2, word3, count(*)::BIGINT AS n FROM grams
WHERE word1 NOT IN (SELECT word FROM stop_list) AND word2 NOT IN (SELECT word FROM stop_list)
  AND word3 NOT IN (SELECT word FROM stop_list)
GROUP BY ALL
