-- Pairs of people (capitalised words after a title) by the ten-line sections of a book that hold both.
WITH w AS (
  SELECT book_id, line_no // 10 AS section,
         list_transform(regexp_extract_all(text, '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+'),
                        lambda x: regexp_replace(x, '''s$', '')) AS ws
  FROM book_lines WHERE line_no // 10 > 0
), titles AS (SELECT unnest(['Mr', 'Mrs', 'Miss', 'Lady', 'Captain', 'Sir', 'Dr']) AS title),
people AS (
  SELECT DISTINCT book_id, ws[i + 1] AS name FROM w, range(1, len(ws)) AS r(i)
  WHERE ws[i] IN (SELECT title FROM titles) AND regexp_matches(ws[i + 1], '^\p{Lu}')
    AND ws[i + 1] NOT IN (SELECT title FROM titles)
    AND lower(ws[i + 1]) NOT IN (SELECT word FROM stop_list WHERE word IS NOT NULL)
), seen AS (
  SELECT DISTINCT o.book_id, o.section, o.name FROM (SELECT book_id, section, unnest(ws) AS name FROM w) o
  JOIN people p ON o.book_id = p.book_id AND o.name = p.name
)
SELECT a.book_id, a.name AS name1, b.name AS name2, count(*)::BIGINT AS sections
FROM seen a JOIN seen b ON a.book_id = b.book_id AND a.section = b.section AND a.name < b.name GROUP BY ALL
