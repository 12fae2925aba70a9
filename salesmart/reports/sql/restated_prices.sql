-- The closes that differ between the price table before and after a refresh.
SELECT symbol, date, past.close AS stored_close, fresh.close AS fetched_close,
       if(past.close > 0 AND isfinite(past.close), 100 * (fresh.close / past.close - 1), NULL)
           AS change_pct
FROM api_financial_data AS past JOIN {{refresh_daily_prices}} AS fresh USING (symbol, date)
WHERE past.close IS DISTINCT FROM fresh.close
