-- Raw topic rows with their position, as the topic stream yields them.
SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM topic_messages
