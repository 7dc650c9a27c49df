-- Segment rows as read with the declared schema.
SELECT id, visitorIds FROM segment_lists
