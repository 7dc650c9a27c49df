-- One membership per list element: the visitor and the segment holding it.
SELECT unnest(l.visitorIds) AS id, l.id AS segmentId FROM segment_lists l
