-- Per applied snapshot of a segment, the visitors in exactly one of it and the one applied before.
WITH s AS (
  SELECT id, "timestamp" AS t, arrived_at AS a, flatten(list(coalesce(visitorIds, []))) AS vs
  FROM segment_events WHERE id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3
), judged AS (
  SELECT *, max(t) OVER (PARTITION BY id ORDER BY a, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s
), applied AS (
  SELECT id, t, vs, row_number() OVER (PARTITION BY id ORDER BY t) AS n FROM judged WHERE before IS NULL OR t > before
), members AS (
  SELECT DISTINCT id, n, v FROM (SELECT id, n, unnest(vs) AS v FROM applied) WHERE v IS NOT NULL
)
SELECT m.id, m.v AS "visitorId", p.t AS "timestamp", 'entered' AS change
FROM members m JOIN applied p USING (id, n) ANTI JOIN members b ON b.id = m.id AND b.v = m.v AND b.n = m.n - 1
UNION ALL
SELECT m.id, m.v, p.t, 'left'
FROM members m JOIN applied p ON p.id = m.id AND p.n = m.n + 1
ANTI JOIN members b ON b.id = m.id AND b.v = m.v AND b.n = m.n + 1
