-- One row per distinct (id, visitorIds, timestamp) snapshot with a time, at its first arrival.
SELECT id, visitorIds, "timestamp", min(arrived_at) AS arrived_at
FROM segment_events WHERE "timestamp" IS NOT NULL
GROUP BY id, visitorIds, "timestamp"
