-- The scores of those extended checks that can run on the landed columns.
WITH verdicts AS (
    SELECT batch_at, 'invalid_units_range' AS check_name, units_sold IS NOT NULL AS checked,
           units_sold NOT BETWEEN 1 AND 100 AS failed
    FROM raw_transactions
    UNION ALL
    SELECT batch_at, 'unknown_customer', customer_id IS NOT NULL,
           customer_id NOT IN (SELECT customer_id FROM dim_customer)
    FROM raw_transactions
    UNION ALL
    SELECT batch_at, 'unknown_product', product_sku IS NOT NULL,
           product_sku NOT IN (SELECT product_sku FROM dim_product)
    FROM raw_transactions
    UNION ALL
    SELECT batch_at, 'unknown_region', region IS NOT NULL,
           region NOT IN (SELECT region_name FROM dim_region)
    FROM raw_transactions
)
SELECT batch_at, check_name, count(*) FILTER (checked) AS records_checked,
       count(*) FILTER (checked AND failed) AS records_failed,
       coalesce(100 * records_failed / nullif(records_checked, 0), 0) AS failure_rate
FROM verdicts
GROUP BY batch_at, check_name
