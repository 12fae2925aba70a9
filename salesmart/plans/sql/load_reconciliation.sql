-- What becomes of each batch's rows.
WITH winners AS (
    SELECT batch_at, date,
           batch_at = min(batch_at) OVER (PARTITION BY transaction_id)
           AND transaction_id NOT IN (SELECT transaction_id FROM fact_transactions) AS is_new
    FROM {{dedup_transactions}}
), counted AS (
    SELECT batch_at, records AS staged,
           (SELECT count(*) FROM {{valid_transactions}} WHERE batch_at = batch.batch_at) AS sound,
           (SELECT count(*) FROM winners WHERE batch_at = batch.batch_at AND is_new) AS inserted,
           (SELECT count(*) FROM winners WHERE batch_at = batch.batch_at AND NOT is_new) AS matched,
           (SELECT count(*) FROM winners WHERE batch_at = batch.batch_at AND is_new
                AND date < batch_at - INTERVAL 720 HOUR) AS late_inserts
    FROM {{volume_alert}} AS batch
)
SELECT batch_at, staged, staged - sound AS rejected, sound - inserted - matched AS superseded,
       inserted, matched, late_inserts
FROM counted
