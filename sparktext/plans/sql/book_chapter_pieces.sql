-- Non-empty pieces of each book's newline-joined text between chapter headings, numbered from 1.
WITH joined AS (
  SELECT book_id, string_agg(coalesce(text, ''), chr(10) ORDER BY line_no, line_id) AS t FROM book_lines GROUP BY ALL
), pieces AS (
  SELECT book_id, unnest(p) AS text, generate_subscripts(p, 1) AS place
  FROM (SELECT book_id, string_split_regex(t, 'Chapter|CHAPTER [0-9IVXLC]') AS p FROM joined)
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY place)::INTEGER AS piece, lower(text) AS text
FROM pieces WHERE text <> ''
