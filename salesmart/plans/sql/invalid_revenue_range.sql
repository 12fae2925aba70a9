-- Per batch, the revenues that are out of bounds.
SELECT batch_at, 'invalid_revenue_range' AS check_name, count(revenue_usd) AS records_checked,
       count(*) FILTER (bad_revenue) AS records_failed
FROM {{flagged_transactions}}
GROUP BY batch_at
