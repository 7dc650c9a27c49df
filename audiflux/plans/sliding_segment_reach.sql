-- Distinct visitors per segment over 24-hour windows starting on every whole UTC hour.
WITH p AS (
  SELECT DISTINCT s, v, time_bucket(INTERVAL 1 HOUR, timezone('UTC', t)) AS h
  FROM (SELECT e.id AS s, unnest(e.visitorIds) AS v, e."timestamp" AS t
        FROM segment_events e WHERE e.id IS NOT NULL AND e."timestamp" IS NOT NULL)
  WHERE v IS NOT NULL
)
SELECT s AS id, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 24 HOUR) AS window_end,
       count(DISTINCT v)::BIGINT AS visitors
FROM (SELECT s, v, h - i * INTERVAL 1 HOUR AS ws FROM p, range(24) r(i))
GROUP BY s, ws
