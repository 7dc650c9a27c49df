-- Per visitor value: ids of the segments listing it, once per occurrence, sorted, ';'-joined.
SELECT v AS visitorId, coalesce(string_agg(s, ';' ORDER BY s), '') AS segmentIds
FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
GROUP BY v
