-- The staging table after all batches: the latest one.
SELECT * EXCLUDE (batch_at) FROM {{conformed_batches}}
WHERE batch_at = (SELECT max(batch_at) FROM raw_transactions)
