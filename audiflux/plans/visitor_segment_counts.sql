-- Per non-null visitor: memberships and distinct segments over non-null pairs.
SELECT v AS visitorId, count(*)::BIGINT AS memberships, count(DISTINCT s)::BIGINT AS segments
FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
WHERE v IS NOT NULL AND s IS NOT NULL
GROUP BY v
