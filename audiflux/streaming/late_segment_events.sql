-- Snapshots the daily stream drops as late: rows with a time and a non-empty list whose UTC day
-- ends at or before the watermark of their arrival batch (largest earlier pair time minus 10 s).
WITH pairs AS (
  SELECT e.id AS s, unnest(e.visitorIds) AS v, e."timestamp" AS t, e.arrived_at
  FROM segment_events e WHERE e."timestamp" IS NOT NULL
), gm AS (
  SELECT arrived_at, max(t) AS m FROM pairs GROUP BY arrived_at
), wm AS (
  SELECT arrived_at, max(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 10 SECOND AS w
  FROM gm
)
SELECT e.id, e."timestamp", e.arrived_at, wm.w AS watermark, len(e.visitorIds)::INTEGER AS elements
FROM segment_events e JOIN wm ON e.arrived_at = wm.arrived_at
WHERE e."timestamp" IS NOT NULL AND len(e.visitorIds) > 0
  AND timezone('UTC', time_bucket(INTERVAL 1 DAY, timezone('UTC', e."timestamp")) + INTERVAL 1 DAY) <= wm.w
