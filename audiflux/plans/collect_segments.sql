-- Per visitor value: non-null segment ids of the rows listing it, once per occurrence, sorted.
SELECT v AS visitorId, coalesce(list_sort(list(s) FILTER (WHERE s IS NOT NULL)), []::VARCHAR[]) AS segmentIds
FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
GROUP BY v
