-- Every segment row, exactly once, as read under the declared schema.
SELECT id, visitorIds FROM segment_lists
