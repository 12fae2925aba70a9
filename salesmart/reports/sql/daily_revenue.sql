-- Revenue per day and region.
SELECT date, region_name, sum(revenue_usd) AS rev
FROM {{wide_sales}}
WHERE date IS NOT NULL AND region_name IS NOT NULL
GROUP BY ALL
