WITH snapshots AS (
  SELECT id, timestamp, row_number() OVER w AS n, lead(timestamp) OVER w AS until
  FROM (SELECT DISTINCT id, timestamp FROM segment_events WHERE id IS NOT NULL AND timestamp IS NOT NULL)
  WINDOW w AS (PARTITION BY id ORDER BY timestamp)
), held AS (
  SELECT DISTINCT * FROM (SELECT id, timestamp, unnest(visitorIds) AS visitorId FROM segment_events) WHERE visitorId IS NOT NULL
), runs AS (
  SELECT id, visitorId, timestamp, until, n - row_number() OVER (PARTITION BY id, visitorId ORDER BY timestamp) AS run
  FROM held JOIN snapshots USING (id, timestamp)
)
SELECT id, visitorId, min(timestamp) AS valid_from, CASE WHEN count(until) = count(*) THEN max(until) END AS valid_to
FROM runs GROUP BY id, visitorId, run
