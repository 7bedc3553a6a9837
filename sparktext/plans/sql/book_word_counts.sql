-- Non-stop words over all novels with more than 600 occurrences.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
)
SELECT word, count(*)::BIGINT AS n FROM toks
WHERE word NOT IN (SELECT word FROM stop_list)
GROUP BY ALL HAVING count(*) > 600
