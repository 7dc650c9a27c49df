-- Routing key 'account_' || account_no mod 3 (non-negative); null for a null account.
SELECT account_no, CASE WHEN account_no IS NULL THEN NULL ELSE 'account_' || (((account_no % 3) + 3) % 3) END AS key
FROM record_drafts
