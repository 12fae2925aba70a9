-- Each check's daily failure rate against that of the seven days before.
WITH days AS (
    SELECT run_at::DATE AS day, check_name, count(*) AS runs,
           sum(records_checked)::BIGINT AS records_checked,
           sum(records_failed)::BIGINT AS records_failed
    FROM validation_log
    GROUP BY ALL
), rates AS (
    SELECT *, coalesce(100 * records_failed / nullif(records_checked, 0), 0) AS failure_rate,
           (SELECT 100 * sum(past.records_failed) / nullif(sum(past.records_checked), 0)
            FROM days AS past
            WHERE past.check_name = days.check_name
              AND past.day BETWEEN days.day - 7 AND days.day - 1) AS prior_rate
    FROM days
)
SELECT *, coalesce(failure_rate > 2 * prior_rate, false) AS degraded FROM rates
