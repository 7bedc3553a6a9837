-- Five most frequent words of each finance class, ties broken by word.
WITH arts AS (
  SELECT company, a.published AS published, a.text AS text FROM (SELECT company, unnest(articles) AS a FROM company_articles)
), w AS (
  SELECT company, published, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM arts
), c AS (
  SELECT s.sentiment, w.word, count(*)::BIGINT AS n FROM w JOIN (SELECT DISTINCT word, sentiment, lexicon FROM sentiment_words) s ON s.word = w.word AND s.lexicon = 'finance'
  GROUP BY ALL
)
SELECT sentiment, word, n FROM c QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word) <= 5
