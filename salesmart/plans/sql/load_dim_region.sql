-- The stored regions and the new ones.
SELECT * FROM dim_region
UNION ALL
SELECT surrogate_key, natural_key, 'Unknown', 'Unknown'
FROM {{assign_surrogate_keys}}
WHERE dimension = 'region'
