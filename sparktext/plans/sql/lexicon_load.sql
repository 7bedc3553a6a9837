-- The score and class lexicons as one long table of valid, distinct entries.
SELECT DISTINCT * FROM (
  SELECT 'score' AS lexicon, word, NULL::VARCHAR AS sentiment, value FROM word_scores
  WHERE word IS NOT NULL AND word = lower(trim(word)) AND value BETWEEN -5 AND 5 AND value <> 0
  UNION ALL
  SELECT lexicon, word, sentiment, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END FROM sentiment_words
  WHERE word IS NOT NULL AND word = lower(trim(word))
)
