-- Visitor lists after replacing every exported segment's memberships with the export's.
WITH old AS (
  SELECT v, s FROM (SELECT p.id AS v, unnest(p.segmentIds) AS s FROM visitor_partials p)
  WHERE v IS NOT NULL AND s IS NOT NULL
), new AS (
  SELECT v, s FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
  WHERE v IS NOT NULL AND s IS NOT NULL
), exported AS (
  SELECT DISTINCT id FROM segment_lists WHERE id IS NOT NULL
), res AS (
  SELECT v, s FROM new
  UNION ALL
  SELECT v, s FROM old WHERE s NOT IN (SELECT id FROM exported)
)
SELECT v AS visitorId, list_sort(list(DISTINCT s)) AS segmentIds FROM res GROUP BY v
