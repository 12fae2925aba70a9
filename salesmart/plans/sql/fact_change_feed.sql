-- Each winner that inserts a fact or changes one of its measures.
WITH states AS (
    SELECT batch_at, transaction_id, revenue_usd, units_sold FROM {{dedup_transactions}}
    UNION ALL SELECT NULL, transaction_id, revenue_usd, units_sold FROM fact_transactions
), steps AS (
    SELECT batch_at, transaction_id, lag(revenue_usd) OVER history AS old_revenue,
           revenue_usd AS new_revenue, lag(units_sold) OVER history AS old_units,
           units_sold AS new_units
    FROM states
    WINDOW history AS (PARTITION BY transaction_id ORDER BY batch_at NULLS FIRST)
)
SELECT batch_at, transaction_id, if(old_revenue IS NULL, 'insert', 'update') AS action,
       old_revenue, new_revenue, old_units, new_units
FROM steps
WHERE batch_at IS NOT NULL
  AND (old_revenue IS DISTINCT FROM new_revenue OR old_units IS DISTINCT FROM new_units)
