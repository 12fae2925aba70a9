-- Revenue against cost per quarter and category.
WITH sales AS (
    SELECT *, CASE WHEN NOT isnan(unit_cost) THEN units_sold * unit_cost END AS spent
    FROM {{wide_sales}}
    WHERE date IS NOT NULL AND product_sku IS NOT NULL
)
SELECT year, quarter, category, count(spent) AS costed_orders,
       count(*) - count(spent) AS uncosted_orders,
       sum(if(spent IS NULL, 0, revenue_usd)) AS revenue, coalesce(sum(spent), 0) AS cost,
       100 * (revenue - cost) / nullif(revenue, 0) AS margin_pct,
       count(*) FILTER (spent - revenue_usd > 0.005) AS loss_orders
FROM sales
GROUP BY year, quarter, category
