-- Each region's daily revenue against each symbol's last known close.
WITH quotes AS (
    SELECT symbol, date, close FROM api_financial_data WHERE close > 0 AND isfinite(close)
), spans AS (
    SELECT symbol, min(date)::DATE AS first_day, max(date)::DATE AS last_day
    FROM quotes
    GROUP BY symbol
), days AS (
    SELECT symbol, region_name, round(rev, 8) AS rev, (date + 1)::TIMESTAMP AS day_end
    FROM spans JOIN {{daily_revenue}} ON date BETWEEN first_day AND last_day
)
SELECT days.symbol, region_name, count(*) AS paired_days,
       if(min(rev) < max(rev) AND min(close) < max(close), corr(rev, close), NULL) AS correlation
FROM days ASOF JOIN quotes ON days.symbol = quotes.symbol AND days.day_end > quotes.date
GROUP BY days.symbol, region_name
HAVING count(*) >= 10
