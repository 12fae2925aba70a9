-- Products connected by chains of links, where a link is a fifth of two products' buyers in common.
WITH RECURSIVE pairs AS (
    SELECT sku_a, sku_b FROM {{products_bought_together}}
    WHERE 5 * buyers_both >= buyers_a + buyers_b - buyers_both
), links AS (
    SELECT unnest([sku_a, sku_b]) AS here, unnest([sku_b, sku_a]) AS there FROM pairs
), reachable AS (
    SELECT product_sku, product_sku AS kin FROM dim_product
    UNION
    SELECT product_sku, there FROM reachable JOIN links ON here = kin
)
SELECT product_sku, min(kin) AS family_sku, count(*) AS family_size
FROM reachable
GROUP BY product_sku
