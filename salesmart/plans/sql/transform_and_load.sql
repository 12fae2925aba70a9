-- The facts after all batches, by natural keys.
WITH sales AS {{net_sales}}
SELECT transaction_id, date_key, customer.customer_id, product.product_sku, place.region_name,
       coalesce(sales.revenue_usd, fact.revenue_usd) AS revenue_usd,
       if(sales.batch_at IS NULL, fact.units_sold, sales.units_sold) AS units_sold,
       fact.channel, fact.rep_id
FROM fact_transactions AS fact
LEFT JOIN sales USING (transaction_id)
LEFT JOIN dim_customer AS customer USING (customer_key)
LEFT JOIN dim_product AS product USING (product_key)
LEFT JOIN dim_region AS place USING (region_key)
UNION ALL
SELECT transaction_id, replace(date::DATE::VARCHAR, '-', '')::BIGINT, customer_id, product_sku,
       region, revenue_usd, units_sold, channel, rep_id
FROM sales ANTI JOIN fact_transactions USING (transaction_id)
