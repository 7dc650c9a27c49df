-- Per visitor whose current and freshly inverted segment sets differ: ids added and removed.
WITH cur AS (
  SELECT DISTINCT v, s FROM (SELECT p.id AS v, unnest(p.segmentIds) AS s FROM visitor_partials p)
  WHERE v IS NOT NULL AND s IS NOT NULL
), new AS (
  SELECT DISTINCT v, s FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
  WHERE v IS NOT NULL AND s IS NOT NULL
), j AS (
  SELECT coalesce(c.v, n.v) AS v, coalesce(c.s, n.s) AS s, c.v IS NOT NULL AS in_cur, n.v IS NOT NULL AS in_new
  FROM cur c FULL OUTER JOIN new n ON c.v = n.v AND c.s = n.s
)
SELECT v AS visitorId,
       coalesce(list_sort(list(s) FILTER (WHERE in_new AND NOT in_cur)), []::VARCHAR[]) AS added,
       coalesce(list_sort(list(s) FILTER (WHERE in_cur AND NOT in_new)), []::VARCHAR[]) AS removed
FROM j WHERE in_cur <> in_new GROUP BY v
