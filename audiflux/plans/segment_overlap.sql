-- Segment pairs (seg_a < seg_b) sharing at least 5 distinct non-null visitors, with Jaccard.
WITH s AS (
  SELECT DISTINCT seg, v FROM (SELECT l.id AS seg, unnest(l.visitorIds) AS v FROM segment_lists l)
  WHERE seg IS NOT NULL AND v IS NOT NULL
), n AS (SELECT seg, count(*) AS n FROM s GROUP BY seg),
p AS (
  SELECT a.seg AS seg_a, b.seg AS seg_b, count(*) AS shared
  FROM s a JOIN s b ON a.v = b.v AND a.seg < b.seg GROUP BY 1, 2
)
SELECT p.seg_a, p.seg_b, p.shared::BIGINT AS shared, p.shared / (na.n + nb.n - p.shared) AS jaccard
FROM p JOIN n na ON na.seg = p.seg_a JOIN n nb ON nb.seg = p.seg_b
WHERE p.shared >= 5
