-- Latest row per (topic, key): each partition's largest offset, then the largest timestamp,
-- ties to the larger partition; keys whose latest value is a tombstone are dropped.
WITH r AS (SELECT DISTINCT * FROM topic_messages WHERE key IS NOT NULL),
pp AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY topic, key, partition ORDER BY "offset" DESC) = 1),
l AS (SELECT * FROM pp QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, partition DESC) = 1)
SELECT topic, key, value, partition, "offset" FROM l WHERE value IS NOT NULL
