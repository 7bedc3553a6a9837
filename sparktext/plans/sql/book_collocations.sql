-- Adjacent non-stop words seen together more than 20 times and more often than by chance (log-likelihood over 10.83).
WITH w AS (
  SELECT regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM book_lines
), pairs AS (
  SELECT ws[i] AS word1, ws[i + 1] AS word2, count(*)::DOUBLE AS o
  FROM w, range(1, len(ws)) AS r(i) WHERE len(ws) >= 2 GROUP BY ALL
), marked AS (
  SELECT *, sum(o) OVER (PARTITION BY word1) AS a, sum(o) OVER (PARTITION BY word2) AS b, sum(o) OVER () AS t FROM pairs
), cells AS (
  SELECT word1, word2, o, a * b / t AS expected,
         unnest([o, a - o, b - o, t - a - b + o]) AS seen,
         unnest([a * b / t, a * (t - b) / t, (t - a) * b / t, (t - a) * (t - b) / t]) AS chance
  FROM marked WHERE o > 20
)
SELECT word1, word2, o::BIGINT AS n, expected,
       2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / chance) ELSE 0 END) AS log_likelihood
FROM cells
WHERE word1 NOT IN (SELECT word FROM stop_list WHERE word IS NOT NULL) AND word2 NOT IN (SELECT word FROM stop_list WHERE word IS NOT NULL)
GROUP BY word1, word2, o, expected
HAVING o > expected AND log_likelihood > 10.83
