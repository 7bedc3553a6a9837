-- Occurrences of 'joy' words per book.
WITH toks AS (
  SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
)
SELECT book_id, word, count(*)::BIGINT AS n FROM toks
WHERE word IN (SELECT word FROM sentiment_words WHERE lexicon = 'emotion' AND sentiment = 'joy')
GROUP BY ALL
