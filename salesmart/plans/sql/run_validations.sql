-- The validation log rows of the five standard checks.
WITH scores AS (
    {{null_critical_columns}}
    UNION ALL {{invalid_revenue_range}}
    UNION ALL {{duplicate_transaction_id}}
    UNION ALL {{invalid_date_range}}
    UNION ALL {{missing_customer_id}}
)
SELECT 'RUN-' || strftime(batch_at, '%Y%m%d%H%M%S') AS run_id, check_name, records_checked,
       records_failed,
       coalesce(100 * records_failed / nullif(records_checked, 0), 0) AS failure_rate,
       batch_at AS run_at
FROM scores
