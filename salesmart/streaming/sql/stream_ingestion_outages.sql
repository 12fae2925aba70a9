-- Consecutive successes of a source that lie more than 24 hours apart.
WITH gaps AS (
    SELECT source,
           lag(run_timestamp) OVER (PARTITION BY source ORDER BY run_timestamp) AS last_success_at,
           run_timestamp AS recovered_at
    FROM ingestion_log
    WHERE status = 'Success'
)
SELECT *,
       (SELECT count(*) FROM ingestion_log AS run
        WHERE run.source = gaps.source
          AND run_timestamp > last_success_at AND run_timestamp < recovered_at) AS failed_runs
FROM gaps
WHERE recovered_at > last_success_at + INTERVAL 24 HOUR
