-- The 100 most frequent non-stop words with weight relative to the top word.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
), c AS (
  SELECT word, count(*)::BIGINT AS n FROM toks WHERE word NOT IN (SELECT word FROM stop_list) GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n, n / max(n) OVER () AS weight
FROM c QUALIFY row_number() OVER (ORDER BY n DESC, word) <= 100
