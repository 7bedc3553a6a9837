-- log10 of the term frequencies per book in 30 shared equal-width bins, empty bins included.
WITH toks AS (
  SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word
  FROM book_lines
), counts AS (
  SELECT book_id, word, count(*) AS n FROM toks GROUP BY ALL
), tf AS (
  SELECT book_id, log10(n / sum(n) OVER (PARTITION BY book_id)) AS tf FROM counts
), kept AS (
  SELECT * FROM tf
), r AS (
  SELECT min(tf) AS lo, max(tf) AS hi, (max(tf) - min(tf)) / 30 AS width FROM kept
), b AS (
  SELECT book_id, CASE WHEN width > 0 THEN least(floor((tf - lo) / width) + 1, 30) ELSE 1 END AS bin FROM kept, r
), grid AS (
  SELECT DISTINCT book_id, g.bin FROM kept, range(1, 31) AS g(bin)
)
SELECT g.book_id, g.bin::INTEGER AS bin, lo + (g.bin - 1) * width AS bin_start, lo + g.bin * width AS bin_end,
       count(b.bin)::BIGINT AS n
FROM grid g CROSS JOIN r LEFT JOIN b ON b.book_id = g.book_id AND b.bin = g.bin
GROUP BY g.book_id, g.bin, lo, width
