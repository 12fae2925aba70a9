-- What the estimate of active customers approximates.
SELECT days.region_name, days.date, count(*) AS order_count,
       count(DISTINCT customer_key) AS active_customers
FROM {{daily_revenue}} AS days
JOIN {{wide_sales}} AS sale
    ON sale.region_name = days.region_name AND sale.date BETWEEN days.date - 29 AND days.date
GROUP BY days.region_name, days.date
