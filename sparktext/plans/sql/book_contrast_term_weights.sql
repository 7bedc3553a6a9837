-- Per polarity word, the class whose rate most exceeds the word's mean rate; top 100 words.
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
), c AS (
  SELECT s.word, s.sentiment, count(*) AS n FROM toks t JOIN (SELECT DISTINCT word, sentiment, lexicon FROM sentiment_words) s
  ON s.word = t.word AND s.lexicon = 'polarity' AND s.sentiment IN ('positive', 'negative')
  WHERE t.word NOT IN (SELECT word FROM stop_list) GROUP BY ALL
), wide AS (
  SELECT word, coalesce(sum(n) FILTER (WHERE sentiment = 'positive'), 0) AS np,
         coalesce(sum(n) FILTER (WHERE sentiment = 'negative'), 0) AS nn FROM c GROUP BY ALL
), r AS (
  SELECT word, np, nn, np / (SELECT sum(np) FROM wide) AS rp, nn / (SELECT sum(nn) FROM wide) AS rn FROM wide
), pick AS (
  SELECT word,
         CASE WHEN rn - (rp + rn) / 2 >= rp - (rp + rn) / 2 THEN 'negative' ELSE 'positive' END AS sentiment,
         (CASE WHEN rn - (rp + rn) / 2 >= rp - (rp + rn) / 2 THEN nn ELSE np END)::BIGINT AS n,
         greatest(rn - (rp + rn) / 2, rp - (rp + rn) / 2) AS excess
  FROM r
)
SELECT * FROM pick QUALIFY row_number() OVER (ORDER BY excess DESC, word) <= 100
