-- Ten most distinctive stop-free bigrams per book by tf-idf, ties kept.
WITH w AS (
  SELECT book_id, regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM book_lines
), pairs AS (
  SELECT book_id, ws[i] AS word1, ws[i + 1] AS word2 FROM w, range(1, len(ws)) AS r(i) WHERE len(ws) >= 2
), kept AS (
  SELECT * FROM pairs WHERE word1 NOT IN (SELECT word FROM stop_list) AND word2 NOT IN (SELECT word FROM stop_list)
), counts AS (
  SELECT book_id, word1 || ' ' || word2 AS bigram, count(*)::BIGINT AS n FROM kept GROUP BY ALL
), scored AS (
  SELECT book_id, bigram, n, n / sum(n) OVER (PARTITION BY book_id) AS tf,
         ln((SELECT count(DISTINCT book_id) FROM counts) / count(*) OVER (PARTITION BY bigram)) AS idf FROM counts
)
SELECT book_id, bigram, n, tf, idf, tf * idf AS tf_idf FROM scored
QUALIFY rank() OVER (PARTITION BY book_id ORDER BY printf('%.11e', tf * idf)::DOUBLE DESC) <= 10
