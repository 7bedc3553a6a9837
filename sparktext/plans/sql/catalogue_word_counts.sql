-- Occurrences of non-stop words in titles and in descriptions.
WITH w AS (
  SELECT 'title' AS field, unnest(regexp_extract_all(lower(title), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM catalogue_records
  UNION ALL
  SELECT 'description', unnest(regexp_extract_all(lower(description), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) FROM catalogue_records
)
SELECT field, word, count(*)::BIGINT AS n FROM w WHERE word NOT IN (SELECT word FROM stop_list) GROUP BY ALL
