-- Value per customer by acquisition channel, first quarter and quarters since.
WITH sales AS (
    SELECT *, date_trunc('quarter', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_start
    FROM {{wide_sales}}
    WHERE date IS NOT NULL AND acquisition_channel IS NOT NULL
), cohorts AS (
    SELECT acquisition_channel, cohort_start, count(DISTINCT customer_id) AS cohort_size
    FROM sales
    GROUP BY ALL
), ages AS (
    SELECT acquisition_channel, cohort_start,
           datediff('quarter', cohort_start, date)::INTEGER AS age,
           cohort_size, count(DISTINCT customer_id) AS active_customers, sum(revenue_usd) AS revenue
    FROM sales JOIN cohorts USING (acquisition_channel, cohort_start)
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY acquisition_channel, cohort_start ORDER BY age) / cohort_size
       AS value_per_customer
FROM ages
