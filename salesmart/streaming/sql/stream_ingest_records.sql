-- Records per hour of arrival and outcome.
WITH routed AS (
    SELECT date_trunc('hour', received_at) AS hour_start, revenue_usd,
           CASE
               WHEN status <> 'ok' THEN 'unreadable'
               WHEN revenue_usd > 0 AND revenue_usd < 1e6 AND date IS NOT NULL
                   AND transaction_id IS NOT NULL THEN 'accepted'
               ELSE 'rejected'
           END AS outcome
    FROM {{parsed_records}}
)
SELECT hour_start, outcome, count(*) AS records,
       sum(revenue_usd) FILTER (outcome = 'accepted') AS revenue
FROM routed
GROUP BY hour_start, outcome
