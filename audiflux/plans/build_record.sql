-- Drafts as records: routing key, id, header and ';'-joined footers.
SELECT CASE WHEN account_no IS NULL THEN NULL ELSE 'account_' || (((account_no % 3) + 3) % 3) END AS key,
       record_id AS id, header,
       CASE WHEN footer_count > 0
            THEN array_to_string(list_transform(range(footer_count), lambda i: 'Footer_' || i), ';')
            ELSE '' END AS footers
FROM record_drafts
