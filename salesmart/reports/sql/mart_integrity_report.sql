-- Per dimension, its unused members and the facts that it does and does not match.
WITH uses AS (
    SELECT unnest(['date', 'customer', 'product', 'region']) AS name,
           unnest([date_key, customer_key, product_key, region_key]) AS used_key, revenue_usd
    FROM fact_transactions
), held AS (
    SELECT 'date' AS name, date_key AS held_key FROM dim_date
    UNION ALL SELECT 'customer', customer_key FROM dim_customer
    UNION ALL SELECT 'product', product_key FROM dim_product
    UNION ALL SELECT 'region', region_key FROM dim_region
), paired AS (
    SELECT coalesce(uses.name, held.name) AS dimension, used_key, held_key, revenue_usd
    FROM uses FULL JOIN held ON uses.name = held.name AND used_key = held_key
)
SELECT dimension, count(DISTINCT held_key) AS members,
       count(held_key) FILTER (used_key IS NULL) AS unused_members,
       count(*) FILTER (used_key = held_key) AS matched_facts,
       count(revenue_usd) FILTER (used_key IS NULL) AS null_key_facts,
       count(used_key) FILTER (held_key IS NULL) AS orphan_facts,
       coalesce(sum(revenue_usd) FILTER (held_key IS NULL), 0) AS dropped_revenue
FROM unnest(['date', 'customer', 'product', 'region']) AS names(dimension)
LEFT JOIN paired USING (dimension)
GROUP BY dimension
