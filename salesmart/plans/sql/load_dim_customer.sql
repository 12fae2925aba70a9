-- The stored customers and the new ones, described by their first batch.
SELECT * FROM dim_customer
UNION ALL
SELECT surrogate_key, natural_key, 'Standard', max(sale.region), max(sale.channel)
FROM {{assign_surrogate_keys}} AS member
JOIN {{valid_transactions}} AS sale
    ON sale.customer_id = member.natural_key AND sale.batch_at = member.first_batch_at
WHERE dimension = 'customer'
GROUP BY surrogate_key, natural_key
