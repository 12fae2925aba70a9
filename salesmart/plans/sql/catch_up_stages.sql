-- What each of three runs finds waiting, and the facts after it.
WITH runs AS (SELECT unnest([1, 2, 3]) AS run_no),
raw AS (
    SELECT *, if(batch_at < '2025-07-02 12:00', 1, 2) AS first_run FROM raw_transactions
), versions AS (
    SELECT transaction_id, revenue_usd, batch_at,
           if(batch_at < '2025-07-02 12:00', 1, 2) AS first_run
    FROM {{dedup_transactions}}
    UNION ALL
    SELECT transaction_id, revenue_usd, '-infinity'::TIMESTAMP, 0 FROM fact_transactions
), facts AS (
    SELECT run_no, arg_max(revenue_usd, batch_at) AS revenue
    FROM runs JOIN versions ON first_run <= run_no
    GROUP BY run_no, transaction_id
), arrivals AS (
    SELECT run_no, count(batch_at) AS records, count(DISTINCT batch_at) AS batches
    FROM runs LEFT JOIN raw ON first_run = run_no
    GROUP BY run_no
)
SELECT run_no, records AS rows_ingested, 5 * batches AS checks_logged, batches AS loads_logged,
       count(revenue) AS fact_rows, coalesce(sum(revenue), 0) AS total_revenue
FROM arrivals LEFT JOIN facts USING (run_no)
GROUP BY ALL
