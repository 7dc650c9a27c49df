-- Final running count per decoded key (null and empty keys separate).
SELECT decode(key) AS key, count(*)::BIGINT AS count FROM topic_messages GROUP BY key
