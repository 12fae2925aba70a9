-- The unseen members of each dimension, numbered on from its highest key.
WITH valid AS {{valid_transactions}}, seen AS (
    SELECT 'region' AS dimension, region AS natural_key, batch_at FROM valid
    UNION ALL SELECT 'product', product_sku, batch_at FROM valid
    UNION ALL SELECT 'customer', customer_id, batch_at FROM valid
), members AS (
    SELECT 'region' AS dimension, region_name AS natural_key, region_key AS member_key
    FROM dim_region
    UNION ALL SELECT 'product', product_sku, product_key FROM dim_product
    UNION ALL SELECT 'customer', customer_id, customer_key FROM dim_customer
), unseen AS (
    SELECT dimension, natural_key, min(batch_at) AS first_batch_at
    FROM seen ANTI JOIN members USING (dimension, natural_key)
    WHERE natural_key IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT coalesce(max(member_key), 0) FROM members WHERE members.dimension = unseen.dimension)
       + row_number() OVER (PARTITION BY dimension ORDER BY first_batch_at, natural_key)
       AS surrogate_key
FROM unseen
