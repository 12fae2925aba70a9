-- Each source's runs on every day from its first to the log's last.
WITH calendar AS (
    SELECT source, unnest(generate_series(
        min(run_timestamp)::DATE, (SELECT max(run_timestamp)::DATE FROM ingestion_log),
        INTERVAL 1 DAY
    ))::DATE AS day
    FROM ingestion_log
    GROUP BY source
)
SELECT source, day, count(*) FILTER (run_timestamp::DATE = day) AS runs,
       count(*) FILTER (run_timestamp::DATE = day AND status <> 'Success') AS failed_runs,
       sum(if(run_timestamp::DATE = day, records_loaded, 0))::BIGINT AS records_loaded,
       max(run_timestamp) FILTER (status = 'Success') AS last_success_at
FROM calendar JOIN ingestion_log USING (source)
WHERE run_timestamp::DATE <= day
GROUP BY source, day
