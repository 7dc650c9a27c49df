-- Per (segment, UTC day): snapshots and distinct non-null visitors.
WITH r AS (
  SELECT id, visitorIds, CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM segment_events WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT a.id, a.day, a.snapshots, coalesce(b.visitors, 0) AS visitors
FROM (SELECT id, day, count(*)::BIGINT AS snapshots FROM r GROUP BY id, day) a
LEFT JOIN (SELECT id, day, count(DISTINCT v)::BIGINT AS visitors
           FROM (SELECT id, day, unnest(visitorIds) AS v FROM r) GROUP BY id, day) b
  ON a.id = b.id AND a.day = b.day
