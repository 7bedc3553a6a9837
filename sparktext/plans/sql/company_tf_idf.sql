-- Eight most distinctive words per company by tf-idf (words with digits removed), ties kept.
WITH arts AS (
  SELECT company, a.published AS published, a.text AS text FROM (SELECT company, unnest(articles) AS a FROM company_articles)
), w AS (
  SELECT company, published, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM arts
), counts AS (
  SELECT company, word, count(*)::BIGINT AS n FROM w WHERE NOT regexp_matches(word, '\p{Nd}') GROUP BY ALL
), scored AS (
  SELECT company, word, n, n / sum(n) OVER (PARTITION BY company) AS tf,
         ln((SELECT count(DISTINCT company) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf
  FROM counts
)
SELECT company, word, n, tf, idf, tf * idf AS tf_idf FROM scored
QUALIFY rank() OVER (PARTITION BY company ORDER BY printf('%.11e', tf * idf)::DOUBLE DESC) <= 8
