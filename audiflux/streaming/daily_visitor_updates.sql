-- Update-mode daily inversion, last emission per visitor-day: every visitor-day with an accepted
-- pair, open or closed; pairs are accepted as in invert_segments_daily.
WITH pairs AS (
  SELECT e.id AS s, unnest(e.visitorIds) AS v, e."timestamp" AS t, e.arrived_at
  FROM segment_events e WHERE e."timestamp" IS NOT NULL
), gm AS (
  SELECT arrived_at, max(t) AS m FROM pairs GROUP BY arrived_at
), wm AS (
  SELECT arrived_at, max(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 10 SECOND AS w
  FROM gm
), acc AS (
  SELECT p.s, p.v, time_bucket(INTERVAL 1 DAY, timezone('UTC', p.t)) AS ds
  FROM pairs p JOIN wm ON p.arrived_at = wm.arrived_at
  WHERE wm.w IS NULL OR timezone('UTC', time_bucket(INTERVAL 1 DAY, timezone('UTC', p.t)) + INTERVAL 1 DAY) > wm.w
)
SELECT v AS visitorId, timezone('UTC', ds) AS window_start, timezone('UTC', ds + INTERVAL 1 DAY) AS window_end,
       coalesce(list_sort(list(s) FILTER (WHERE s IS NOT NULL)), []::VARCHAR[]) AS segmentIds
FROM acc
GROUP BY v, ds
