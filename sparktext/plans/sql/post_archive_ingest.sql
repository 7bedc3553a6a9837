-- One row per post: the latest fetch, with a parsable UTC creation time.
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
)
SELECT post_id, person, created_at, text, source, fetched_at FROM posts
