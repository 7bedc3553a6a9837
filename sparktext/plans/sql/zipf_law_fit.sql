-- Least squares of log10 tf on log10 rank over ranks 10..500, pooled over books.
WITH toks AS (
  SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
), counts AS (
  SELECT book_id, word, count(*) AS n FROM toks GROUP BY ALL
), ranked AS (
  SELECT row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank,
         n / sum(n) OVER (PARTITION BY book_id) AS tf
  FROM counts
)
SELECT regr_slope(log10(tf), log10(rank)) AS slope, regr_intercept(log10(tf), log10(rank)) AS intercept,
       count(*)::BIGINT AS points
FROM ranked WHERE rank BETWEEN 10 AND 500
