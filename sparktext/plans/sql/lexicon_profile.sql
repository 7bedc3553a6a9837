-- Entries and percentage per class of each lexicon, and per value of the score lexicon.
WITH e AS (
  SELECT lexicon, sentiment, count(*) AS entries FROM sentiment_words GROUP BY ALL
  UNION ALL
  SELECT 'score', value::VARCHAR, count(*) FROM word_scores GROUP BY ALL
)
SELECT lexicon, sentiment, entries::BIGINT AS entries, 100.0 * entries / sum(entries) OVER (PARTITION BY lexicon) AS pct FROM e
