-- The landed rows with a NaN revenue read as null.
SELECT * REPLACE (CASE WHEN NOT isnan(revenue_usd) THEN revenue_usd END AS revenue_usd)
FROM raw_transactions
