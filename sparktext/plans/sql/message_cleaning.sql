-- Body lines of newsgroup messages: headers, quotes, attributions and signatures removed.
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
)
SELECT * FROM clean
