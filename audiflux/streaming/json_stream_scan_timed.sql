-- Timed segment rows as read from the stream with the declared schema.
SELECT id, visitorIds, "timestamp" FROM segment_events
