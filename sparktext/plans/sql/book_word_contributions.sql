-- Words moving novel sentiment most: top 25 by |occurrences * value|, ties kept.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
), c AS (
  SELECT word, count(*)::BIGINT AS occurrences, (count(*) * any_value(value))::BIGINT AS contribution
  FROM toks JOIN (SELECT DISTINCT word, value FROM word_scores) USING (word) GROUP BY ALL
)
SELECT word, occurrences, contribution FROM c
QUALIFY rank() OVER (ORDER BY abs(contribution) DESC) <= 25
