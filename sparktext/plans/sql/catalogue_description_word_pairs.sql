-- Records whose description holds both words, per unordered pair of non-stop words.
WITH w AS (
  SELECT DISTINCT oid, word FROM (SELECT oid, unnest(regexp_extract_all(lower(description), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM catalogue_records)
  WHERE word NOT IN (SELECT word FROM stop_list)
)
SELECT a.word AS item1, b.word AS item2, count(*)::BIGINT AS n
FROM w a JOIN w b ON a.oid = b.oid AND a.word < b.word GROUP BY ALL
