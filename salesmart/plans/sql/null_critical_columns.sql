-- Per batch, the rows without an id, a date or a revenue.
SELECT batch_at, 'null_critical_columns' AS check_name, count(*) AS records_checked,
       count(*) FILTER (null_critical) AS records_failed
FROM {{flagged_transactions}}
GROUP BY batch_at
