-- The facts in the standing selection of workplace supplies.
SELECT transaction_id, date_key, customer_key, product_key, region_key, revenue_usd, units_sold,
       channel, rep_id
FROM {{wide_sales}}
WHERE date BETWEEN DATE '2024-01-15' AND DATE '2100-01-01'
  AND region_name IN ('North America', 'EMEA', 'Îles d''Avrel')
  AND category IN ('General', 'Office', 'Café & Pantry')
  AND channel IN ('Direct', 'Online')
