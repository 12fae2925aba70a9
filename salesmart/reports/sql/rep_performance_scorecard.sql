-- Deals, revenue and units per rep and region.
SELECT rep_id, region_name, count(*) AS deals_closed, sum(revenue_usd) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units
FROM {{wide_sales}}
WHERE region_name IS NOT NULL
GROUP BY ALL
