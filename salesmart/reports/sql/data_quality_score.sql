-- The mean pass rate of the checks run on the last day of the year.
SELECT coalesce(avg(100 - failure_rate), 100) AS quality_score, quality_score >= 99 AS meets_target
FROM validation_log
WHERE run_at::DATE = DATE '2025-06-30'
