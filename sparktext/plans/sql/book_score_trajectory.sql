-- Sum of word scores per book and 80-line block.
WITH toks AS (
  SELECT book_id, (line_no // 80)::BIGINT AS block, unnest(regexp_extract_all(lower(text), '(?:\p{L}\p{M}*(?:[''.]\p{L}\p{M}*)*|\p{Nd}(?:[.,'']\p{Nd})*|_)+')) AS word
  FROM book_lines
)
SELECT book_id, block, count(*)::BIGINT AS matched, sum(value)::BIGINT AS score
FROM toks JOIN (SELECT DISTINCT word, value FROM word_scores) USING (word) GROUP BY ALL
