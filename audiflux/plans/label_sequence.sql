-- Footer labels Footer_0 .. Footer_(n-1) per draft; empty for null, zero or negative counts.
SELECT record_id,
       CASE WHEN footer_count > 0 THEN list_transform(range(footer_count), lambda i: 'Footer_' || i)
            ELSE []::VARCHAR[] END AS footers
FROM record_drafts
