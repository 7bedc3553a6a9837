-- Twenty equal-width bins of post times per person over the overall range, zero counts included.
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
), t AS (
  SELECT person, epoch_us(created_at) AS us FROM posts
), r AS (
  SELECT min(us) AS lo, max(us) AS hi, (max(us) - min(us)) / 20.0 AS width FROM t
), b AS (
  SELECT person, least(floor((us - lo) / width) + 1, 20)::INTEGER AS bin FROM t, r
), grid AS (
  SELECT DISTINCT person, g.bin::INTEGER AS bin FROM t, range(1, 21) AS g(bin)
)
SELECT g.person, g.bin, make_timestamp((lo + (g.bin - 1) * width)::BIGINT) AS bin_start, count(b.bin)::BIGINT AS n
FROM grid g CROSS JOIN r LEFT JOIN b ON b.person = g.person AND b.bin = g.bin
GROUP BY g.person, g.bin, lo, width
