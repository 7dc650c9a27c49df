-- Per visitor: first and last event time, active UTC days, distinct segments.
SELECT v AS visitorId, min(t) AS first_seen, max(t) AS last_seen,
       count(DISTINCT CAST(timezone('UTC', t) AS DATE))::BIGINT AS active_days,
       count(DISTINCT s)::BIGINT AS segments
FROM (SELECT e.id AS s, unnest(e.visitorIds) AS v, e."timestamp" AS t
      FROM segment_events e WHERE e."timestamp" IS NOT NULL)
WHERE v IS NOT NULL
GROUP BY v
