-- One message per draft: key 'account_' || account_no mod 3, value the compact JSON record.
SELECT CASE WHEN account_no IS NULL THEN NULL ELSE 'account_' || (((account_no % 3) + 3) % 3) END AS key,
       to_json({'id': record_id,
                'body': {'header': header,
                         'footers': CASE WHEN footer_count > 0
                                         THEN list_transform(range(footer_count), lambda i: 'Footer_' || i)
                                         ELSE []::VARCHAR[] END}})::VARCHAR AS value
FROM record_drafts
