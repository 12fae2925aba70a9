-- The transaction records ingested on the last day of the year.
SELECT coalesce(sum(records_loaded), 0)::BIGINT AS total_records, total_records - 5000 AS target_gap
FROM ingestion_log
WHERE source = 'Transactions' AND run_timestamp::DATE = DATE '2025-06-30'
