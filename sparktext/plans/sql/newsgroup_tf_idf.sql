-- Twelve most distinctive words per newsgroup by tf-idf, ties kept.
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
), totals AS (
  SELECT newsgroup, sum(n) AS total FROM counts GROUP BY ALL
), dfreq AS (
  SELECT word, count(*) AS d FROM counts GROUP BY ALL
), scored AS (
  SELECT c.newsgroup, c.word, c.n, c.n / t.total AS tf, ln((SELECT count(*) FROM totals) / d.d) AS idf
  FROM counts c JOIN totals t USING (newsgroup) JOIN dfreq d USING (word)
)
SELECT newsgroup, word, n, tf, idf, tf * idf AS tf_idf FROM scored
QUALIFY rank() OVER (PARTITION BY newsgroup ORDER BY printf('%.11e', tf * idf)::DOUBLE DESC) <= 12
