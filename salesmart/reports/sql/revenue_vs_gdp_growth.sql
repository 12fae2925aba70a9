-- Yearly revenue growth per region beside its country's latest growth figure.
WITH years AS (
    SELECT region_name, year, country, sum(revenue_usd) AS revenue
    FROM {{wide_sales}}
    WHERE date IS NOT NULL AND region_name IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT DISTINCT ON (country_code, date) country_code, date, gdp_growth
    FROM {{flatten_indicator}} JOIN indicator_payloads USING (payload_id)
    WHERE country_code <> ''
    ORDER BY fetched_at DESC, payload_id DESC, gdp_growth DESC
)
SELECT this.*, 100 * (this.revenue - past.revenue) / past.revenue AS revenue_growth, gdp_growth
FROM years AS this
LEFT JOIN years AS past ON past.region_name = this.region_name AND past.year = this.year - 1
LEFT JOIN figures ON country_code = this.country AND year(figures.date) = this.year
