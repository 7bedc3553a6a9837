-- Finance-lexicon positive and negative word counts per company and their score.
WITH arts AS (
  SELECT company, a.published AS published, a.text AS text FROM (SELECT company, unnest(articles) AS a FROM company_articles)
), w AS (
  SELECT company, published, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM arts
), m AS (
  SELECT company, sentiment FROM w JOIN (SELECT DISTINCT word, sentiment, lexicon FROM sentiment_words) s ON s.word = w.word AND s.lexicon = 'finance'
), per AS (
  SELECT company, count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
         count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative FROM m GROUP BY ALL
)
SELECT company, positive, negative,
       CASE WHEN positive + negative > 0 THEN (positive - negative) / (positive + negative) END AS score FROM per
