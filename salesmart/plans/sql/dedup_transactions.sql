-- The winning valid row of each id in each batch.
SELECT * FROM {{valid_transactions}}
QUALIFY row_number() OVER (
    PARTITION BY batch_at, transaction_id
    ORDER BY date DESC, customer_id DESC NULLS LAST, product_sku DESC NULLS LAST,
             region DESC NULLS LAST, revenue_usd DESC, units_sold DESC NULLS LAST,
             channel DESC NULLS LAST, rep_id DESC NULLS LAST
) = 1
