-- Each batch's score over the five standard checks.
SELECT run_at AS batch_at, max(records_checked) AS records,
       max(records_failed) FILTER (check_name = 'duplicate_transaction_id') AS duplicate_ids,
       100 - avg(failure_rate) AS quality_score, quality_score >= 99 AS meets_target
FROM {{run_validations}}
GROUP BY run_at
