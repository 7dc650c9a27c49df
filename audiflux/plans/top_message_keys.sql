-- The ten busiest non-null keys and their share of all rows.
WITH c AS (
  SELECT decode(key) AS key, count(*)::BIGINT AS messages FROM topic_messages WHERE key IS NOT NULL GROUP BY key
)
SELECT (row_number() OVER (ORDER BY messages DESC, key))::INTEGER AS rank, key, messages,
       messages / (SELECT count(*) FROM topic_messages)::DOUBLE AS share
FROM c ORDER BY messages DESC, key LIMIT 10
