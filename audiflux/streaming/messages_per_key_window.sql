-- Messages and value bytes per decoded key and UTC hour of message time.
SELECT decode(key) AS key,
       timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp"))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) + INTERVAL 1 HOUR) AS window_end,
       count(*)::BIGINT AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM topic_messages
GROUP BY key, time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp"))
