-- Revenue and units per month and region.
SELECT year, month, region_name, sum(revenue_usd) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units
FROM {{wide_sales}}
WHERE date IS NOT NULL AND region_name IS NOT NULL
GROUP BY ALL
