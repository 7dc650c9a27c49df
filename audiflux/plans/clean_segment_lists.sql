WITH rows AS (
  SELECT translate(trim(id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id, visitorIds FROM segment_lists
), members AS (
  SELECT id, translate(trim(v, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS v FROM (SELECT id, unnest(visitorIds) AS v FROM rows)
)
SELECT r.id, coalesce(list(DISTINCT m.v ORDER BY m.v) FILTER (WHERE m.v <> ''), []) AS visitorIds
FROM (SELECT DISTINCT id FROM rows WHERE id <> '') r LEFT JOIN (SELECT DISTINCT * FROM members) m ON r.id = m.id
GROUP BY r.id
