-- Per visitor value over all snapshots, times ignored: distinct non-null segment ids, sorted.
SELECT v AS visitorId,
       coalesce(list_sort(list(DISTINCT s) FILTER (WHERE s IS NOT NULL)), []::VARCHAR[]) AS segmentIds
FROM (SELECT e.id AS s, unnest(e.visitorIds) AS v FROM segment_events e)
GROUP BY v
