SELECT DISTINCT key, value FROM topic_messages r
WHERE topic = 'audience.records.retry' AND NOT EXISTS (
  SELECT 1 FROM topic_messages m
  WHERE m.topic = 'audience.records' AND m.key IS NOT DISTINCT FROM r.key AND m.value IS NOT DISTINCT FROM r.value)
