-- Pearson correlation of newsgroups' word-count vectors over all words, absent counts as zero.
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
), groups AS (
  SELECT DISTINCT newsgroup FROM counts
), grid AS (
  SELECT g.newsgroup, w.word, coalesce(c.n, 0)::DOUBLE AS x
  FROM groups g CROSS JOIN (SELECT DISTINCT word FROM counts) w
  LEFT JOIN counts c ON c.newsgroup = g.newsgroup AND c.word = w.word
), pairs AS (
  SELECT a.newsgroup AS item1, b.newsgroup AS item2, count(*) AS nw, sum(a.x * b.x) AS sxy, sum(a.x) AS sx,
         sum(b.x) AS sy, sum(a.x * a.x) AS sxx, sum(b.x * b.x) AS syy
  FROM grid a JOIN grid b ON a.word = b.word AND a.newsgroup <> b.newsgroup GROUP BY ALL
)
SELECT item1, item2,
       CASE WHEN (nw * sxx - sx * sx) * (nw * syy - sy * sy) > 0
            THEN (nw * sxy - sx * sy) / sqrt((nw * sxx - sx * sx) * (nw * syy - sy * sy)) END AS correlation
FROM pairs
