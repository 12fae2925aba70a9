-- Monthly revenue by region of all landed rows taken as one batch.
WITH facts AS (
    SELECT DISTINCT ON (transaction_id) * FROM {{valid_transactions}}
    ORDER BY date DESC, customer_id DESC NULLS LAST, product_sku DESC NULLS LAST,
             region DESC NULLS LAST, revenue_usd DESC, units_sold DESC NULLS LAST
)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, region AS region_name,
       sum(revenue_usd) AS total_revenue, sum(units_sold)::BIGINT AS total_units
FROM facts
WHERE region IS NOT NULL
GROUP BY ALL
