-- Phi correlation of keyword presence across records for keywords with at least 50 rows.
WITH kw AS (
  SELECT oid, upper(k) AS keyword FROM (SELECT oid, unnest(keywords) AS k FROM catalogue_records) WHERE k IS NOT NULL
), keep AS (
  SELECT keyword FROM kw GROUP BY ALL HAVING count(*) >= 50
), d AS (
  SELECT DISTINCT oid, keyword FROM kw WHERE keyword IN (SELECT keyword FROM keep)
), per AS (
  SELECT keyword, count(*) AS na FROM d GROUP BY ALL
), co AS (
  SELECT a.keyword AS item1, b.keyword AS item2, count(*) AS nab
  FROM d a JOIN d b ON a.oid = b.oid AND a.keyword < b.keyword GROUP BY ALL
), nn AS (SELECT count(DISTINCT oid)::DOUBLE AS n FROM d)
SELECT a.keyword AS item1, b.keyword AS item2,
       CASE WHEN a.na * (nn.n - a.na) * b.na * (nn.n - b.na) > 0 THEN
         (nn.n * coalesce(co.nab, 0) - a.na * b.na) / sqrt(a.na * (nn.n - a.na) * b.na * (nn.n - b.na)) END AS correlation
FROM per a JOIN per b ON a.keyword < b.keyword CROSS JOIN nn
LEFT JOIN co ON co.item1 = a.keyword AND co.item2 = b.keyword
