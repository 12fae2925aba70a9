-- Each sale under its first day and region, with its last revenue.
SELECT date::DATE AS date, region AS region_name, count(*) AS order_count, sum(revenue_usd) AS rev
FROM {{net_sales}}
WHERE region <> 'Unknown'
GROUP BY 1, 2
