-- Per topic partition: offset range, distinct offsets, missing offsets, repeats, latest timestamp.
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset")::BIGINT AS messages,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeated,
       max("timestamp") AS last_timestamp
FROM topic_messages GROUP BY topic, partition
