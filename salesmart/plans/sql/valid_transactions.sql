-- The rows that may enter the mart.
SELECT * FROM {{conformed_batches}}
WHERE revenue_usd > 0 AND revenue_usd < 1e6 AND date IS NOT NULL AND transaction_id IS NOT NULL
