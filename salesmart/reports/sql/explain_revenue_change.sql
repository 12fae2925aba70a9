-- Each region's change from the month before, split by what its products did.
WITH months AS (
    SELECT region_name, date_trunc('month', date)::DATE AS month_start,
           coalesce(if(units_sold > 0, product_key::VARCHAR, NULL), 'other') AS product,
           sum(revenue_usd) AS revenue, sum(units_sold)::DOUBLE AS units
    FROM {{wide_sales}}
    WHERE date IS NOT NULL AND region_name IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT region_name, month_start, product = 'other' AS is_other,
           coalesce(now.revenue, 0) - coalesce(old.revenue, 0) AS change,
           if(NOT is_other, (now.units - old.units) * old.revenue / old.units, NULL) AS volume,
           if(NOT is_other, now.revenue - now.units * old.revenue / old.units, NULL) AS price
    FROM months AS now
    FULL JOIN (
        SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months
    ) AS old USING (region_name, month_start, product)
)
SELECT region_name, month_start, sum(change) AS revenue_change,
       coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(price), 0) AS price_effect,
       coalesce(sum(change) FILTER (NOT is_other AND price IS NULL), 0) AS range_effect,
       coalesce(sum(change) FILTER (is_other), 0) AS other_effect
FROM compared
WHERE month_start <= (SELECT max(month_start) FROM months)
GROUP BY ALL
