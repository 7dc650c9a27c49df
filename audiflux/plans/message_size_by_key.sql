-- Per key (null and empty separate): messages, value bytes, largest value, tombstones.
SELECT decode(key) AS key, count(*)::BIGINT AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       coalesce(max(octet_length(value)), 0)::BIGINT AS max_bytes,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones
FROM topic_messages GROUP BY key
