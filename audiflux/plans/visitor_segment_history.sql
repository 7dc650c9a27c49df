-- Per (visitor, segment) in timed snapshots: first and last UTC day, active days, snapshots.
SELECT v AS visitorId, s AS id, min(d) AS first_day, max(d) AS last_day,
       count(DISTINCT d)::BIGINT AS active_days, count(*)::BIGINT AS snapshots
FROM (SELECT e.id AS s, unnest(e.visitorIds) AS v, CAST(timezone('UTC', e."timestamp") AS DATE) AS d
      FROM segment_events e WHERE e."timestamp" IS NOT NULL AND e.id IS NOT NULL)
WHERE v IS NOT NULL
GROUP BY v, s
