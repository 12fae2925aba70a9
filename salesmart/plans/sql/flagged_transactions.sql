-- Every landed row with a flag for each standard check that it fails.
SELECT *,
       transaction_id IS NULL OR date IS NULL OR revenue_usd IS NULL AS null_critical,
       coalesce(NOT (revenue_usd > 0 AND revenue_usd < 1e6), false) AS bad_revenue,
       count(transaction_id) OVER (PARTITION BY batch_at, transaction_id) > 1 AS duplicate_id,
       coalesce(date NOT BETWEEN batch_at::DATE - INTERVAL 5 YEAR AND batch_at::DATE, false)
           AS bad_date,
       coalesce(regexp_full_match(customer_id, ' *'), true) AS missing_customer,
       null_critical OR bad_revenue AS rejected
FROM {{conformed_batches}}
