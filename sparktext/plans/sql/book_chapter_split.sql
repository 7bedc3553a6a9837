-- Chapters per book: non-empty pieces of the newline-joined text split at the heading pattern.
WITH joined AS (
  SELECT book_id, string_agg(coalesce(text, ''), chr(10) ORDER BY line_no) AS t FROM book_lines GROUP BY ALL
)
SELECT book_id, len(list_filter(string_split_regex(t, 'Chapter|CHAPTER [0-9IVXLC]'), lambda p: p <> ''))::BIGINT AS chapters
FROM joined
