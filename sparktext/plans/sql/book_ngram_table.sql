-- Every two- and three-word window of every line with its position.
WITH w AS (
  SELECT book_id, line_no, regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM book_lines
)
SELECT book_id, line_no, 2 AS n, i::INTEGER AS pos, ws[i] || ' ' || ws[i + 1] AS ngram
FROM w, range(1, len(ws)) AS r(i) WHERE len(ws) >= 2
UNION ALL
SELECT book_id, line_no, 3, i::INTEGER, ws[i] || ' ' || ws[i + 1] || ' ' || ws[i + 2]
FROM w, range(1, len(ws) - 1) AS r(i) WHERE len(ws) >= 3
