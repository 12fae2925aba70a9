-- What the staging profile approximates.
SELECT batch_at, column_name, count(*) AS records, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_values
FROM (
    SELECT batch_at, COLUMNS(* EXCLUDE (batch_at))::VARCHAR
    -- 0.0 and -0.0 are one value, though they print differently.
    FROM (SELECT * REPLACE (if(revenue_usd = 0, 0, revenue_usd) AS revenue_usd)
          FROM {{conformed_batches}})
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    transaction_id, date, customer_id, product_sku, region, revenue_usd, units_sold, channel, rep_id
))
GROUP BY batch_at, column_name
