-- The weeks in which a product sold four times its mean of the eight weeks before, or more.
WITH weeks AS (
    SELECT product_sku, date_trunc('week', date)::DATE AS week_start,
           sum(units_sold)::BIGINT AS units
    FROM {{wide_sales}}
    WHERE product_sku IS NOT NULL AND date IS NOT NULL AND units_sold > 0
    GROUP BY ALL
)
SELECT product_sku, this.week_start, this.units, sum(past.units) / 8 AS baseline,
       100 * (this.units - baseline) / baseline AS rise_pct
FROM weeks AS this JOIN weeks AS past USING (product_sku)
WHERE past.week_start BETWEEN this.week_start - 56 AND this.week_start - 7
GROUP BY product_sku, this.week_start, this.units
HAVING count(*) >= 4 AND this.units >= 4 * baseline
