-- The rows, revenue and repeated natural keys of the five tables and four views.
WITH sales AS {{wide_sales}}, keys AS (
    SELECT 'dim_region' AS object_name, count(*) AS copies FROM dim_region GROUP BY region_name
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product GROUP BY product_sku
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer GROUP BY customer_id
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date GROUP BY date
    UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions GROUP BY transaction_id
    UNION ALL
    SELECT unnest(['dim_region', 'dim_product', 'dim_customer', 'dim_date', 'fact_transactions']), 0
)
SELECT object_name, sum(copies)::BIGINT AS row_count,
       if(object_name = 'fact_transactions',
          (SELECT coalesce(sum(revenue_usd), 0) FROM fact_transactions), NULL) AS revenue,
       count(*) FILTER (copies > 1) AS repeated_keys
FROM keys GROUP BY object_name
UNION ALL
SELECT 'monthly_revenue_by_region', count(DISTINCT (year, month, region_name)),
       coalesce(sum(revenue_usd), 0), NULL
FROM sales WHERE date IS NOT NULL AND region_name IS NOT NULL
UNION ALL
SELECT 'top_products_by_quarter', count(DISTINCT (year, quarter, product_sku, category)),
       coalesce(sum(revenue_usd), 0), NULL
FROM sales WHERE date IS NOT NULL AND product_sku IS NOT NULL
UNION ALL
SELECT 'customer_lifetime_value_summary', count(DISTINCT (customer_id, segment)),
       coalesce(sum(revenue_usd), 0), NULL
FROM sales WHERE date IS NOT NULL AND customer_id IS NOT NULL
UNION ALL
SELECT 'rep_performance_scorecard', count(DISTINCT (rep_id, region_name)),
       coalesce(sum(revenue_usd), 0), NULL
FROM sales WHERE region_name IS NOT NULL
