-- Per batch, the rows that name no customer.
SELECT batch_at, 'missing_customer_id' AS check_name, count(*) AS records_checked,
       count(*) FILTER (missing_customer) AS records_failed
FROM {{flagged_transactions}}
GROUP BY batch_at
