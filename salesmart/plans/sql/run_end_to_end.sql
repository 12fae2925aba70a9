-- Each batch's size, failed checks and resulting fact count.
SELECT batch_at, count(*) AS records_loaded, count(*) FILTER (null_critical) AS null_failures,
       count(*) FILTER (bad_revenue) AS revenue_failures,
       count(DISTINCT transaction_id) FILTER (duplicate_id) AS duplicate_failures,
       count(*) FILTER (bad_date) AS date_failures,
       count(*) FILTER (missing_customer) AS customer_failures, rows_affected AS fact_rows
FROM {{flagged_transactions}} JOIN {{audit_load}} ON logged_at = batch_at
GROUP BY batch_at, rows_affected
