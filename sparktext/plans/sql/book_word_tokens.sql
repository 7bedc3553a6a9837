-- Stop-free word occurrences with book, author, line, chapter and position.
WITH lines AS (
  SELECT book_id, author, line_no, text,
         (sum(CASE WHEN regexp_matches(text, '(?i)^chapter [0-9ivxlc]') THEN 1 ELSE 0 END)
           OVER (PARTITION BY book_id ORDER BY line_no))::BIGINT AS chapter
  FROM book_lines
), w AS (
  SELECT book_id, author, line_no, chapter, regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+') AS ws FROM lines
), toks AS (
  SELECT book_id, author, line_no, chapter, unnest(generate_series(1, len(ws)))::INTEGER AS pos, unnest(ws) AS word FROM w
)
SELECT * FROM toks WHERE word NOT IN (SELECT word FROM stop_list)
