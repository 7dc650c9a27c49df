WITH entries AS (
  SELECT visitorId, id, min(timestamp) AS t
  FROM (SELECT unnest(visitorIds) AS visitorId, id, timestamp FROM segment_events)
  WHERE visitorId IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY visitorId, id
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY visitorId ORDER BY t) AS n FROM entries
)
SELECT a.id AS from_id, b.id AS to_id, count(*) AS visitors, avg(epoch_us(b.t) - epoch_us(a.t)) / 3600000000 AS mean_hours
FROM ranked a JOIN ranked b ON a.visitorId = b.visitorId AND b.n = a.n + 1
GROUP BY a.id, b.id
