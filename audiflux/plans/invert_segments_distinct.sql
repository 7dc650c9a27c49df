-- Per visitor value: distinct non-null segment ids, sorted.
SELECT v AS visitorId,
       coalesce(list_sort(list(DISTINCT s) FILTER (WHERE s IS NOT NULL)), []::VARCHAR[]) AS segmentIds
FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
GROUP BY v
