-- Customers per acquisition channel.
SELECT acquisition_channel, count(*) AS users
FROM dim_customer
GROUP BY acquisition_channel
HAVING acquisition_channel IS NOT NULL
ORDER BY users DESC, acquisition_channel
