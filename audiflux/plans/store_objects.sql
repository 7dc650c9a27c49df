-- Objects stored from object_puts: safe names (1-1024 bytes, relative, no empty, '.' or '..'
-- segment) with a non-null body, excluding names given two or more distinct bodies.
WITH ok AS (
  SELECT object_key, body FROM object_puts
  WHERE object_key IS NOT NULL AND body IS NOT NULL
    AND octet_length(encode(object_key)) BETWEEN 1 AND 1024
    AND NOT starts_with(object_key, '/')
    AND NOT list_contains(string_split(object_key, '/'), '')
    AND NOT list_contains(string_split(object_key, '/'), '.')
    AND NOT list_contains(string_split(object_key, '/'), '..')
), k AS (
  SELECT object_key, min(body) AS body FROM ok GROUP BY object_key HAVING count(DISTINCT body) = 1
)
SELECT object_key, octet_length(encode(body))::BIGINT AS size, body FROM k
