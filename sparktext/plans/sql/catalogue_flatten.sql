-- Keyword rows of the catalogue as written; null elements dropped.
SELECT oid, keyword FROM (SELECT oid, unnest(keywords) AS keyword FROM catalogue_records) WHERE keyword IS NOT NULL
