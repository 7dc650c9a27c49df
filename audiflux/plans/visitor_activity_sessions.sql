-- Visitor sessions: consecutive pairs less than 30 minutes apart share a session.
WITH p AS (
  SELECT v, s, t FROM (SELECT e.id AS s, unnest(e.visitorIds) AS v, e."timestamp" AS t
                       FROM segment_events e WHERE e."timestamp" IS NOT NULL)
  WHERE v IS NOT NULL
), g AS (
  SELECT v, s, t,
         CASE WHEN lag(t) OVER (PARTITION BY v ORDER BY t) IS NULL
                OR t - lag(t) OVER (PARTITION BY v ORDER BY t) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM p
), n AS (
  SELECT v, s, t, sum(is_start) OVER (PARTITION BY v ORDER BY t ROWS UNBOUNDED PRECEDING) AS sess FROM g
)
SELECT v AS visitorId, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS pairs, count(DISTINCT s)::BIGINT AS segments
FROM n GROUP BY v, sess
