-- Ordered pairs (sub, super) of distinct segments where the non-empty sub set lies inside super.
WITH s AS (
  SELECT DISTINCT seg, v FROM (SELECT l.id AS seg, unnest(l.visitorIds) AS v FROM segment_lists l)
  WHERE seg IS NOT NULL AND v IS NOT NULL
), n AS (SELECT seg, count(*) AS n FROM s GROUP BY seg),
p AS (
  SELECT a.seg AS sub_id, b.seg AS super_id, count(*) AS shared
  FROM s a JOIN s b ON a.v = b.v AND a.seg <> b.seg GROUP BY 1, 2
)
SELECT p.sub_id, p.super_id, na.n::BIGINT AS sub_visitors, nb.n::BIGINT AS super_visitors
FROM p JOIN n na ON na.seg = p.sub_id JOIN n nb ON nb.seg = p.super_id
WHERE p.shared = na.n
