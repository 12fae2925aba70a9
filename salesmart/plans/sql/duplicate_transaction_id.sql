-- Per batch, the ids that are on several rows.
SELECT batch_at, 'duplicate_transaction_id' AS check_name, count(*) AS records_checked,
       count(DISTINCT transaction_id) FILTER (duplicate_id) AS records_failed
FROM {{flagged_transactions}}
GROUP BY batch_at
