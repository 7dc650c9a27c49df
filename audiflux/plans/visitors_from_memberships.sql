-- Memberships grouped by visitor, non-null segment ids sorted and ';'-joined.
SELECT v AS id, coalesce(string_agg(s, ';' ORDER BY s), '') AS segmentIds
FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
GROUP BY v
