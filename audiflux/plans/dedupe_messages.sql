-- One row per topic position (rows sharing a position are identical).
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp", timestampType FROM topic_messages
