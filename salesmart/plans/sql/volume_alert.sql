-- Each batch's size against the expected one.
SELECT batch_at, count(*) AS records, 5000::BIGINT AS expected, count(*) < 5000 AS is_short
FROM raw_transactions
GROUP BY batch_at
