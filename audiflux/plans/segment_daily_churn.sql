-- Per (segment, UTC day): visitors present, entered since and left since the previous day.
WITH p AS (
  SELECT DISTINCT s, v, day FROM (
    SELECT e.id AS s, unnest(e.visitorIds) AS v, CAST(timezone('UTC', e."timestamp") AS DATE) AS day
    FROM segment_events e WHERE e.id IS NOT NULL AND e."timestamp" IS NOT NULL)
  WHERE v IS NOT NULL
), j AS (
  SELECT coalesce(c.s, q.s) AS s, coalesce(c.day, q.day + 1) AS day,
         c.v IS NOT NULL AS cur, q.v IS NOT NULL AS prev
  FROM p c FULL OUTER JOIN p q ON c.s = q.s AND c.v = q.v AND c.day = q.day + 1
)
SELECT s AS id, day,
       count(*) FILTER (WHERE cur)::BIGINT AS visitors,
       count(*) FILTER (WHERE cur AND NOT prev)::BIGINT AS entered,
       count(*) FILTER (WHERE prev AND NOT cur)::BIGINT AS "left"
FROM j GROUP BY s, day
