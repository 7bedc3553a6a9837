-- Adjacent word pairs within a line, neither word a stop word.
WITH w AS (
  SELECT regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM book_lines
), pairs AS (
  SELECT ws[i] AS word1, ws[i + 1] AS word2
  FROM w, range(1, len(ws)) AS r(i)
  WHERE len(ws) >= 2
)
SELECT word1, word2, count(*)::BIGINT AS n FROM pairs
WHERE word1 NOT IN (SELECT word FROM stop_list) AND word2 NOT IN (SELECT word FROM stop_list)
GROUP BY ALL
