-- One sparse count vector per document over the vocabulary ordered by total count, then term.
WITH cells AS (
  SELECT doc_id, term, max(count) AS count FROM news_term_counts WHERE count > 0 GROUP BY ALL
), vocab AS (
  SELECT term, (row_number() OVER (ORDER BY total DESC, term) - 1)::INTEGER AS term_id
  FROM (SELECT term, sum(count) AS total FROM cells GROUP BY term)
)
SELECT doc_id, (SELECT count(*) FROM vocab)::INTEGER AS size, list(term_id ORDER BY term_id) AS indices,
       list(count ORDER BY term_id) AS "values"
FROM cells JOIN vocab USING (term) GROUP BY doc_id
