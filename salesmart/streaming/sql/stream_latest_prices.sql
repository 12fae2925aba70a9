-- Each symbol's response counts and the last day of its newest usable response.
WITH bars AS {{flatten_daily_prices}}, newest AS (
    SELECT DISTINCT ON (bars.symbol) bars.symbol, payload_id, date, close
    FROM bars JOIN price_payloads USING (payload_id)
    ORDER BY fetched_at DESC, payload_id DESC, date DESC
), counts AS (
    SELECT symbol, count(*) AS payloads,
           count(*) FILTER (payload_id NOT IN (SELECT payload_id FROM bars)) AS unusable
    FROM price_payloads
    GROUP BY symbol
)
SELECT * FROM counts LEFT JOIN newest USING (symbol)
