-- Per book and word: count, book total, frequency rank (ties broken by word) and tf.
WITH toks AS (
  SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
), counts AS (
  SELECT book_id, word, count(*)::BIGINT AS n FROM toks GROUP BY ALL
)
SELECT book_id, word, n, (sum(n) OVER (PARTITION BY book_id))::BIGINT AS total,
       row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank,
       n / sum(n) OVER (PARTITION BY book_id) AS tf
FROM counts
