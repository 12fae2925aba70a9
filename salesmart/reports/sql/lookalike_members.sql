-- The new members that equal a stored one once case and padding are set aside.
WITH members AS (
    SELECT 'region' AS dimension, region_name AS spelling FROM dim_region
    UNION ALL SELECT 'product', product_sku FROM dim_product
    UNION ALL SELECT 'customer', customer_id FROM dim_customer
), matches AS (
    SELECT dimension, natural_key, min(spelling) AS stored_as
    FROM {{assign_surrogate_keys}} JOIN members USING (dimension)
    WHERE lower(trim(natural_key, E' \t\r\n')) = lower(trim(spelling, E' \t\r\n'))
    GROUP BY dimension, natural_key
), mentions AS (
    SELECT unnest(['region', 'product', 'customer']) AS dimension,
           unnest([region, product_sku, customer_id]) AS natural_key, revenue_usd
    FROM {{valid_transactions}}
)
SELECT dimension, natural_key, stored_as, count(*) AS records, sum(revenue_usd) AS revenue
FROM matches JOIN mentions USING (dimension, natural_key)
GROUP BY dimension, natural_key, stored_as
