-- Documents, terms, non-zero cells, sparsity and total of the news matrix.
SELECT count(DISTINCT doc_id)::BIGINT AS documents, count(DISTINCT term)::BIGINT AS terms, count(*)::BIGINT AS non_zero,
       1 - count(*) / (count(DISTINCT doc_id) * count(DISTINCT term)) AS sparsity, sum(count) AS total
FROM news_term_counts WHERE count > 0
