-- The valid rows with the keys that the stored dimensions hold for them.
SELECT transaction_id, replace(date::DATE::VARCHAR, '-', '')::BIGINT AS date_key,
       (SELECT customer_key FROM dim_customer WHERE customer_id = sale.customer_id) AS customer_key,
       (SELECT product_key FROM dim_product WHERE product_sku = sale.product_sku) AS product_key,
       (SELECT region_key FROM dim_region WHERE region_name = sale.region) AS region_key,
       revenue_usd, units_sold, channel, rep_id
FROM {{valid_transactions}} AS sale
