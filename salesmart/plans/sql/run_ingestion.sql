-- A log row for each batch, each usable price response and each growth fetch with figures.
SELECT batch_at AS run_timestamp, 'Transactions' AS source, count(*) AS records_loaded,
       'Success' AS status
FROM raw_transactions
GROUP BY batch_at
UNION ALL
SELECT fetched_at, 'Prices', count(*), 'Success'
FROM {{flatten_daily_prices}} JOIN price_payloads USING (payload_id)
GROUP BY payload_id, fetched_at
UNION ALL
SELECT fetched_at, 'Indicators', count(*), 'Success'
FROM {{flatten_indicator}} JOIN indicator_payloads USING (payload_id)
GROUP BY fetched_at
