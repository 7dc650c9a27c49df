-- Per non-null segment named in visitor lists: the visitor ids naming it, once per occurrence, sorted.
SELECT s AS id, coalesce(list_sort(list(v) FILTER (WHERE v IS NOT NULL)), []::VARCHAR[]) AS visitorIds
FROM (SELECT p.id AS v, unnest(p.segmentIds) AS s FROM visitor_partials p)
WHERE s IS NOT NULL
GROUP BY s
