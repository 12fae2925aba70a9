-- The stored products and the new ones.
SELECT * FROM dim_product
UNION ALL
SELECT surrogate_key, natural_key, 'General', 'General', 10.0
FROM {{assign_surrogate_keys}}
WHERE dimension = 'product'
