-- One message per visitor with a non-null segment: key the visitor, value {id, segmentIds}.
SELECT v AS key, to_json({'id': v, 'segmentIds': list_sort(list(DISTINCT s))})::VARCHAR AS value
FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
WHERE v IS NOT NULL AND s IS NOT NULL
GROUP BY v
