-- Per batch, the dates outside the reporting window.
SELECT batch_at, 'invalid_date_range' AS check_name, count(date) AS records_checked,
       count(*) FILTER (bad_date) AS records_failed
FROM {{flagged_transactions}}
GROUP BY batch_at
