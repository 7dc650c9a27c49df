-- Per segment id (null one group): rows, list entries, distinct non-null visitors.
SELECT a.id, a.rows, a.entries, coalesce(b.visitors, 0) AS visitors
FROM (SELECT id, count(*)::BIGINT AS rows, sum(coalesce(len(visitorIds), 0))::BIGINT AS entries
      FROM segment_lists GROUP BY id) a
LEFT JOIN (SELECT s, count(DISTINCT v)::BIGINT AS visitors
           FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l) GROUP BY s) b
  ON a.id IS NOT DISTINCT FROM b.s
