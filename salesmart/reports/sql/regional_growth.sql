-- Monthly revenue against the calendar month and year before, with a twelve-month total.
WITH months AS (
    SELECT region_name, year, month, year * 12 + month AS serial, total_revenue AS revenue
    FROM {{monthly_revenue_by_region}}
)
SELECT region_name, this.year, this.month, this.revenue,
       max(100 * (this.revenue - past.revenue) / past.revenue)
           FILTER (past.serial = this.serial - 1) AS mom_pct,
       max(100 * (this.revenue - past.revenue) / past.revenue)
           FILTER (past.serial = this.serial - 12) AS yoy_pct,
       sum(past.revenue) FILTER (past.serial > this.serial - 12) AS trailing_revenue
FROM months AS this JOIN months AS past USING (region_name)
WHERE past.serial BETWEEN this.serial - 12 AND this.serial
GROUP BY region_name, this.year, this.month, this.revenue
