-- Totals for every subset of the four filter attributes.
SELECT grouping(month_start, region_name, category, channel)::INTEGER AS rolled_up, month_start,
       region_name, category, channel, count(*) AS order_count, sum(revenue_usd) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM {{wide_sales}})
GROUP BY CUBE (month_start, region_name, category, channel)
HAVING count(*) > 0
