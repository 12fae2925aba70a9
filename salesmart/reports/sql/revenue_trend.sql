-- Daily revenue of the main regions over the financial year.
SELECT * FROM {{daily_revenue}}
WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
  AND region_name IN ('North America', 'EMEA', 'APAC', 'LATAM')
ORDER BY date, region_name
