-- For the six keywords with most records, the 15 description words of highest tf-idf in any of their records.
WITH kw AS (
  SELECT oid, upper(k) AS keyword FROM (SELECT oid, unnest(keywords) AS k FROM catalogue_records) WHERE k IS NOT NULL
), w AS (
  SELECT oid, unnest(regexp_extract_all(lower(description), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM catalogue_records
), counts AS (
  SELECT oid, word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stop_list) GROUP BY ALL
), scored AS (
  SELECT oid, word, n / sum(n) OVER (PARTITION BY oid) AS tf,
         ln((SELECT count(DISTINCT oid) FROM counts) / count(*) OVER (PARTITION BY word)) AS idf
  FROM counts
), chosen AS (
  SELECT keyword FROM kw GROUP BY ALL ORDER BY count(DISTINCT oid) DESC, keyword LIMIT 6
), best AS (
  SELECT k.keyword, s.word, max(s.tf * s.idf) AS tf_idf
  FROM scored s JOIN (SELECT DISTINCT oid, keyword FROM kw WHERE keyword IN (SELECT keyword FROM chosen)) k USING (oid)
  WHERE abs(s.tf - 1) >= 1.49e-8 GROUP BY ALL
)
SELECT keyword, word, tf_idf FROM best
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY tf_idf DESC, word) <= 15
