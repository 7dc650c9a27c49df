WITH asked AS (
  SELECT list(DISTINCT translate(trim(id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS ids FROM visitor_partials
  WHERE id IS NOT NULL AND (segmentIds IS NULL OR len(segmentIds) < 2) AND translate(trim(id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') <> ''
)
SELECT id, [v FOR v IN visitorIds IF v IS NULL OR NOT coalesce(list_contains(asked.ids, translate(trim(v, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), false)] AS visitorIds
FROM segment_lists, asked
