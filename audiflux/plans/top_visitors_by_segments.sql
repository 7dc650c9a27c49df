-- The 100 visitors in the most distinct segments, ties by id.
SELECT (row_number() OVER (ORDER BY segments DESC, visitorId))::INTEGER AS rank, visitorId, segments
FROM (SELECT v AS visitorId, count(DISTINCT s)::BIGINT AS segments
      FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l)
      WHERE v IS NOT NULL AND s IS NOT NULL
      GROUP BY v
      ORDER BY segments DESC, visitorId
      LIMIT 100)
