-- Each symbol's newest usable response, or else its stored rows.
WITH fetched AS (
    SELECT bars.* EXCLUDE (payload_id)
    FROM {{flatten_daily_prices}} AS bars JOIN price_payloads USING (payload_id)
    QUALIFY rank() OVER (PARTITION BY bars.symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT * FROM fetched
UNION ALL
SELECT * FROM api_financial_data ANTI JOIN fetched USING (symbol)
