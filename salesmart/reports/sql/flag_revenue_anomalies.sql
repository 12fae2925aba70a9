-- The sales priced over four times above or below their product's median.
WITH priced AS (
    SELECT transaction_id, product_sku, revenue_usd / units_sold AS unit_price,
           median(revenue_usd / units_sold) OVER (PARTITION BY product_sku) AS median_price
    FROM {{wide_sales}}
    WHERE product_sku IS NOT NULL AND units_sold > 0
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced
WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
