-- Records listing both keywords, per unordered keyword pair.
WITH kw AS (
  SELECT oid, upper(k) AS keyword FROM (SELECT oid, unnest(keywords) AS k FROM catalogue_records) WHERE k IS NOT NULL
), d AS (SELECT DISTINCT oid, keyword FROM kw)
SELECT a.keyword AS item1, b.keyword AS item2, count(*)::BIGINT AS n
FROM d a JOIN d b ON a.oid = b.oid AND a.keyword < b.keyword GROUP BY ALL
