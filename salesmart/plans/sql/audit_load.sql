-- One entry per batch with the number of facts after it.
WITH ids AS (
    SELECT transaction_id, batch_at AS since FROM {{valid_transactions}}
    UNION ALL SELECT transaction_id, '-infinity'::TIMESTAMP FROM fact_transactions
)
SELECT 'ETL-' || strftime(batch_at, '%Y%m%d%H%M%S') AS run_id, 'Transform & Load' AS step_name,
       'etl_user' AS user_name,
       (SELECT count(DISTINCT transaction_id) FROM ids WHERE since <= batch_at) AS rows_affected,
       'Success' AS status, batch_at AS logged_at
FROM (SELECT DISTINCT batch_at FROM raw_transactions)
