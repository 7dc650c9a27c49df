-- One row of data-quality counts over segment exports.
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_id,
       count(*) FILTER (WHERE id = '')::BIGINT AS empty_id,
       count(*) FILTER (WHERE id <> regexp_replace(id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))::BIGINT AS padded_id,
       count(*) FILTER (WHERE visitorIds IS NULL)::BIGINT AS null_list,
       count(*) FILTER (WHERE len(visitorIds) = 0)::BIGINT AS empty_list,
       coalesce(sum(len(list_filter(visitorIds, lambda x: x IS NULL))), 0)::BIGINT AS null_elements,
       coalesce(sum(len(list_filter(visitorIds, lambda x: x = ''))), 0)::BIGINT AS empty_elements,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, visitorIds FROM segment_lists)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM segment_lists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS repeated_ids,
       coalesce(sum(len(list_filter(visitorIds, lambda x: x IS NOT NULL)) - len(list_distinct(visitorIds))), 0)::BIGINT AS repeated_in_list
FROM segment_lists
