-- Smoothed log ratio of word use between two people in 2016, words used at least ten times.
WITH latest AS (
  SELECT * FROM post_archive
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, person DESC, created DESC, text DESC, source DESC) = 1
), parsed AS (
  SELECT post_id, person,
         coalesce(try_strptime(created, '%Y-%m-%d %H:%M:%S'), try_strptime(created, '%Y-%m-%dT%H:%M:%SZ')) AS created_at,
         text, source, fetched_at
  FROM latest
), posts AS (
  SELECT * FROM parsed WHERE created_at IS NOT NULL
), pieces AS (
  SELECT post_id, person, created_at, unnest(p) AS piece, generate_subscripts(p, 1)::INTEGER AS pos
  FROM (SELECT *, string_split_regex(regexp_replace(regexp_replace(text, '&amp;|&lt;|&gt;', '', 'g'),
                                                    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+') AS p
        FROM posts WHERE NOT starts_with(text, 'RT'))
), cleaned AS (
  SELECT post_id, person, created_at, pos,
         CASE WHEN regexp_matches(lower(piece), '^https?://') THEN lower(piece)
              ELSE regexp_extract(lower(piece), '^[@#]?', 0)
                   || regexp_replace(CASE WHEN regexp_matches(lower(piece), '^[@#]') THEN substr(lower(piece), 2)
                                          ELSE lower(piece) END, '[^\p{L}\p{N}_'']', '', 'g') END AS word
  FROM pieces
), tokens AS (
  SELECT * FROM cleaned
  WHERE word <> '' AND regexp_matches(word, '[a-z]')
    AND word NOT IN (SELECT word FROM stop_list UNION SELECT replace(word, '''', '') FROM stop_list)
), y AS (
  SELECT * FROM tokens WHERE created_at >= TIMESTAMP '2016-01-01' AND created_at < TIMESTAMP '2017-01-01'
    AND NOT starts_with(word, '@') AND person IN ('okapi_dev', 'mossberry')
), c AS (
  SELECT word, count(*) FILTER (WHERE person = 'okapi_dev')::BIGINT AS n_a,
         count(*) FILTER (WHERE person = 'mossberry')::BIGINT AS n_b FROM y GROUP BY ALL HAVING count(*) >= 10
)
SELECT word, n_a, n_b, ln(((n_a + 1) / ((SELECT sum(n_a) FROM c) + 1)) / ((n_b + 1) / ((SELECT sum(n_b) FROM c) + 1))) AS logratio
FROM c
