-- The non-zero cells of the news matrix, which unpacked vectors must reproduce.
SELECT DISTINCT doc_id, term, count FROM news_term_counts WHERE count > 0
