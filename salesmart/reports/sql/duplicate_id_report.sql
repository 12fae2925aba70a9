-- The ids that repeat within a batch, with their different and their valid versions.
SELECT batch_at, transaction_id, count(*) AS copies, count(DISTINCT landed) AS versions,
       count(DISTINCT landed) FILTER (date IS NOT NULL AND revenue_usd > 0 AND revenue_usd < 1e6)
       AS valid_versions,
       valid_versions > 1 AS conflicting
FROM {{conformed_batches}} AS landed
WHERE transaction_id IS NOT NULL
GROUP BY batch_at, transaction_id
HAVING count(*) > 1
