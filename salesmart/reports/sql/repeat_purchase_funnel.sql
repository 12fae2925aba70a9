-- Per acquisition channel, the customers who buy, return within 90 days, and return again.
WITH visits AS (
    SELECT customer_key, list_sort(list(DISTINCT date)) AS visit
    FROM fact_transactions JOIN dim_date USING (date_key)
    GROUP BY customer_key
)
SELECT acquisition_channel, count(*) AS customers, count(visit) AS buyers,
       count(*) FILTER (visit[2] - visit[1] <= 90) AS returned,
       count(*) FILTER (visit[2] - visit[1] <= 90 AND visit[3] - visit[2] <= 90) AS retained,
       avg(visit[2] - visit[1]) FILTER (visit[2] - visit[1] <= 90) AS mean_days_to_return
FROM dim_customer LEFT JOIN visits USING (customer_key)
WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel
