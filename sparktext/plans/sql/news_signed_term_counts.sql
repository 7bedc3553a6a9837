-- Polarity terms with weighted count at least 200, negated for negative terms.
WITH c AS (
  SELECT term, sentiment, sum(count) AS n FROM news_term_counts
  JOIN (SELECT DISTINCT word, sentiment, lexicon FROM sentiment_words) sentiment_words ON sentiment_words.word = news_term_counts.term AND lexicon = 'polarity' GROUP BY ALL
)
SELECT term, sentiment, n, CASE WHEN sentiment = 'negative' THEN -n ELSE n END AS signed FROM c WHERE n >= 200
