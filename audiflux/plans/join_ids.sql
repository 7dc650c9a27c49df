-- Each row's visitor list joined with ';', null elements skipped, null lists null.
SELECT id,
       CASE WHEN visitorIds IS NULL THEN NULL
            ELSE coalesce(array_to_string(list_filter(visitorIds, lambda x: x IS NOT NULL), ';'), '') END AS visitorIds
FROM segment_lists
