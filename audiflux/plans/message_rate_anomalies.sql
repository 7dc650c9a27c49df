-- Hours in which a key's count exceeds mean + 3 * population stddev of its hourly counts
-- over every hour from its first to its last message hour (empty hours count 0).
WITH h AS (
  SELECT decode(key) AS key, time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS hs, count(*) AS n
  FROM topic_messages WHERE key IS NOT NULL GROUP BY ALL
), span AS (
  SELECT key, unnest(generate_series(min(hs), max(hs), INTERVAL 1 HOUR)) AS hs FROM h GROUP BY key
), filled AS (
  SELECT s.key, s.hs, coalesce(h.n, 0) AS n FROM span s LEFT JOIN h ON s.key = h.key AND s.hs = h.hs
), st AS (
  SELECT key, avg(n) AS mean, stddev_pop(n) AS sd FROM filled GROUP BY key
)
SELECT h.key, timezone('UTC', h.hs) AS hour_start, h.n::BIGINT AS messages, st.mean, st.sd AS stddev
FROM h JOIN st ON h.key = st.key
WHERE h.n > st.mean + 3 * st.sd
