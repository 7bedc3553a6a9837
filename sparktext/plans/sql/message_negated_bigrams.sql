-- Scored words right after a negator in clean bodies; ten largest |n * value| per negator, ties kept.
WITH d AS (
  SELECT DISTINCT ON (newsgroup, message_id, line_no) newsgroup, message_id, line_no, text FROM group_messages
), m AS (
  SELECT *, sum(CASE WHEN text = '' THEN 1 ELSE 0 END) OVER w AS s1,
         sum(CASE WHEN starts_with(text, '--') THEN 1 ELSE 0 END) OVER w AS s2
  FROM d WINDOW w AS (PARTITION BY newsgroup, message_id ORDER BY line_no)
), clean AS (
  SELECT newsgroup, message_id, line_no, text FROM m
  WHERE s1 > 0 AND s2 = 0 AND text IS NOT NULL
    AND (text = '' OR regexp_matches(text, '^[^>]+[A-Za-z0-9]'))
    AND NOT regexp_matches(text, 'writes(:|\.\.\.)$') AND NOT starts_with(text, 'In article <')
), w AS (
  SELECT regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM clean
), pairs AS (
  SELECT ws[i] AS word1, ws[i + 1] AS word2 FROM w, range(1, len(ws)) AS r(i) WHERE len(ws) >= 2
), c AS (
  SELECT word1, word2, any_value(value) AS value, count(*)::BIGINT AS n,
         (count(*) * any_value(value))::BIGINT AS contribution
  FROM pairs JOIN word_scores ON word_scores.word = pairs.word2
  WHERE word1 IN ('not', 'no', 'never', 'without', 'don''t', 'can''t') GROUP BY ALL
)
SELECT * FROM c QUALIFY rank() OVER (PARTITION BY word1 ORDER BY abs(contribution) DESC) <= 10
