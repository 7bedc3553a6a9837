-- Top 15 words per book by tf-idf (documents = books), ties at the cut kept.
WITH toks AS (
  SELECT book_id, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word FROM book_lines
), counts AS (
  SELECT book_id, word, count(*)::BIGINT AS n FROM toks GROUP BY ALL
), totals AS (
  SELECT book_id, sum(n) AS total FROM counts GROUP BY ALL
), dfreq AS (
  SELECT word, count(*) AS d FROM counts GROUP BY ALL
), scored AS (
  SELECT c.book_id, c.word, c.n, c.n / t.total AS tf,
         ln((SELECT count(*) FROM totals) / d.d) AS idf
  FROM counts c JOIN totals t USING (book_id) JOIN dfreq d USING (word)
), ranked AS (
  SELECT *, tf * idf AS tf_idf,
         rank() OVER (PARTITION BY book_id ORDER BY printf('%.11e', tf * idf)::DOUBLE DESC) AS rk
  FROM scored
)
SELECT r.book_id, b.title, r.word, r.n, r.tf, r.idf, r.tf_idf
FROM ranked r JOIN (SELECT book_id, min(title) AS title FROM book_lines GROUP BY ALL) b USING (book_id)
WHERE rk <= 15
