-- Segments per power-of-two bucket of distinct visitors; size 0 is [0, 1).
WITH sizes AS (
  SELECT coalesce(b.n, 0) AS n
  FROM (SELECT DISTINCT id FROM segment_lists) a
  LEFT JOIN (SELECT s, count(DISTINCT v) AS n
             FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l) GROUP BY s) b
    ON a.id IS NOT DISTINCT FROM b.s
), b AS (
  SELECT CASE WHEN n = 0 THEN 0 ELSE (1::BIGINT << floor(log2(n))::INTEGER) END AS lo FROM sizes
)
SELECT lo::BIGINT AS bucket_low, (CASE WHEN lo = 0 THEN 1 ELSE 2 * lo END)::BIGINT AS bucket_high,
       count(*)::BIGINT AS segments
FROM b GROUP BY lo
