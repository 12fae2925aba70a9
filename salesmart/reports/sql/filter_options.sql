-- The values that the dashboard's filters offer.
SELECT 'region' AS facet, region_name AS value FROM dim_region WHERE region_name <> 'Unknown'
UNION SELECT 'category', category FROM dim_product WHERE category <> 'Unknown'
UNION SELECT 'channel', channel FROM fact_transactions WHERE channel IS NOT NULL
