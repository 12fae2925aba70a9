-- The pairs of products with three or more buyers in common.
WITH bought AS (
    SELECT customer_id, product_sku, count(*) OVER (PARTITION BY product_sku) AS buyers
    FROM {{wide_sales}}
    WHERE customer_id IS NOT NULL AND product_sku IS NOT NULL
    GROUP BY customer_id, product_sku
)
SELECT a.product_sku AS sku_a, b.product_sku AS sku_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b USING (customer_id)
WHERE a.product_sku < b.product_sku
GROUP BY a.product_sku, b.product_sku, a.buyers, b.buyers
HAVING count(*) >= 3
