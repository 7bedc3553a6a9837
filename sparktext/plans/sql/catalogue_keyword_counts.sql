-- Rows and records per case-merged keyword.
WITH kw AS (
  SELECT oid, upper(k) AS keyword FROM (SELECT oid, unnest(keywords) AS k FROM catalogue_records) WHERE k IS NOT NULL
)
SELECT keyword, count(*)::BIGINT AS n, count(DISTINCT oid)::BIGINT AS records FROM kw GROUP BY ALL
