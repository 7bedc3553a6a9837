-- Non-stop words with the largest |n * score| in company articles, twelve with ties.
WITH arts AS (
  SELECT company, a.published AS published, a.text AS text FROM (SELECT company, unnest(articles) AS a FROM company_articles)
), w AS (
  SELECT company, published, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM arts
), c AS (
  SELECT word, count(*)::BIGINT AS n, any_value(value) AS value, (count(*) * any_value(value))::BIGINT AS contribution
  FROM w JOIN word_scores USING (word) WHERE word NOT IN (SELECT word FROM stop_list) GROUP BY ALL
)
SELECT * FROM c QUALIFY rank() OVER (ORDER BY abs(contribution) DESC) <= 12
