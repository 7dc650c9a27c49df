-- All lists of a visitor id concatenated, sorted with nulls first.
SELECT id,
       coalesce(list_sort(flatten(list(segmentIds) FILTER (WHERE segmentIds IS NOT NULL)), 'ASC', 'NULLS FIRST'),
                []::VARCHAR[]) AS segmentIds
FROM visitor_partials
GROUP BY id
