-- Purchase span, orders and revenue per customer.
SELECT customer_id, segment, min(date) AS first_purchase_date, max(date) AS latest_purchase_date,
       count(DISTINCT transaction_id) AS total_orders, sum(revenue_usd) AS lifetime_revenue
FROM {{wide_sales}}
WHERE date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
