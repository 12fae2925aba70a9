-- Monthly revenue by region before and after the waiting batches.
WITH sales AS {{net_sales}}, placed AS (
    SELECT year, month, region_name, fact.revenue_usd AS old_revenue,
           coalesce(sales.revenue_usd, fact.revenue_usd) AS new_revenue
    FROM fact_transactions AS fact
    JOIN dim_date USING (date_key)
    JOIN dim_region USING (region_key)
    LEFT JOIN sales USING (transaction_id)
    UNION ALL
    SELECT year(date)::INTEGER, month(date)::INTEGER, region, NULL, revenue_usd
    FROM sales ANTI JOIN fact_transactions USING (transaction_id)
    WHERE region IS NOT NULL
)
SELECT year, month, region_name, coalesce(sum(old_revenue), 0) AS revenue_before,
       sum(new_revenue) AS revenue_after, count(*) FILTER (old_revenue IS NULL) AS facts_added,
       count(*) FILTER (old_revenue <> new_revenue) AS facts_corrected
FROM placed
GROUP BY ALL
