-- Each quote's change, 20-row average and running peak.
SELECT symbol, date, close,
       100 * (close - lag(close) OVER series) / lag(close) OVER series AS return_pct,
       if(row_number() OVER series >= 20, avg(close) OVER (series ROWS 19 PRECEDING), NULL)
       AS average_20,
       max(close) OVER series AS peak_close
FROM api_financial_data
WHERE close > 0 AND isfinite(close)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
