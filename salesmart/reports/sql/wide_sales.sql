-- Every fact with the attributes of its dimensions, which are null where a key has no match.
SELECT * FROM fact_transactions
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_region USING (region_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_customer USING (customer_key)
