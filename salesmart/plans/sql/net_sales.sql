-- Each id as its first batch delivered it, with the measures of its last.
WITH winners AS {{dedup_transactions}}
SELECT earliest.* REPLACE (latest.revenue_usd AS revenue_usd, latest.units_sold AS units_sold)
FROM (SELECT DISTINCT ON (transaction_id) * FROM winners ORDER BY batch_at) AS earliest
JOIN (SELECT DISTINCT ON (transaction_id) * FROM winners ORDER BY batch_at DESC) AS latest
    USING (transaction_id)
