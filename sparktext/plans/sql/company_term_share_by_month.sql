-- Monthly share of the six most frequent words, zero rows included.
WITH arts AS (
  SELECT company, a.published AS published, a.text AS text FROM (SELECT company, unnest(articles) AS a FROM company_articles)
), w AS (
  SELECT company, published, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM arts
), dated AS (
  SELECT date_trunc('month', published) AS month, word FROM w WHERE published IS NOT NULL
), totals AS (
  SELECT date_trunc('month', a.published) AS month, coalesce(any_value(d.n), 0)::BIGINT AS total
  FROM arts a LEFT JOIN (SELECT month, count(*) AS n FROM dated GROUP BY ALL) d ON d.month = date_trunc('month', a.published)
  WHERE a.published IS NOT NULL GROUP BY 1
), terms AS (
  SELECT word AS term FROM dated GROUP BY ALL ORDER BY count(*) DESC, word LIMIT 6
), counts AS (
  SELECT month, word AS term, count(*) AS c FROM dated GROUP BY ALL
)
SELECT t.month, terms.term, coalesce(c.c, 0)::BIGINT AS count, t.total, coalesce(c.c, 0) / nullif(t.total, 0) AS share
FROM totals t CROSS JOIN terms LEFT JOIN counts c ON c.month = t.month AND c.term = terms.term
