-- Non-empty clean lines of the most positive and most negative messages, joined by newlines.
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
), words AS (
  SELECT newsgroup, message_id, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM clean
), kept AS (
  SELECT * FROM words WHERE regexp_matches(word, '[a-z'']$') AND word NOT IN (SELECT word FROM stop_list)
), counts AS (
  SELECT newsgroup, word, count(*)::BIGINT AS n FROM kept GROUP BY ALL
), per AS (
  SELECT newsgroup, message_id, avg(value) AS sentiment
  FROM kept JOIN word_scores USING (word) GROUP BY ALL HAVING count(*) >= 5
), chosen AS (
  SELECT newsgroup, message_id FROM per
  QUALIFY rank() OVER (ORDER BY sentiment DESC) = 1 OR rank() OVER (ORDER BY sentiment ASC) = 1
)
SELECT newsgroup, message_id, string_agg(text, chr(10) ORDER BY line_no) AS body
FROM clean JOIN chosen USING (newsgroup, message_id) WHERE text <> '' GROUP BY ALL
