-- For each segment, the five other segments sharing the most distinct visitors, ties by id.
WITH s AS (
  SELECT DISTINCT seg, v FROM (SELECT l.id AS seg, unnest(l.visitorIds) AS v FROM segment_lists l)
  WHERE seg IS NOT NULL AND v IS NOT NULL
), p AS (
  SELECT a.seg AS id, b.seg AS other_id, count(*) AS shared
  FROM s a JOIN s b ON a.v = b.v AND a.seg <> b.seg GROUP BY 1, 2
), r AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY shared DESC, other_id) AS rnk, other_id, shared FROM p
)
SELECT id, rnk::INTEGER AS rank, other_id, shared::BIGINT AS shared FROM r WHERE rnk <= 5
