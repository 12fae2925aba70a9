-- The stored days and the newly seen ones.
WITH seen AS (
    SELECT DISTINCT replace(date::DATE::VARCHAR, '-', '')::BIGINT AS date_key, date::DATE AS day
    FROM {{valid_transactions}}
)
SELECT * FROM dim_date
UNION ALL
SELECT date_key, day, month(day)::INTEGER, quarter(day)::INTEGER, year(day)::INTEGER,
       (isodow(day) % 7)::INTEGER
FROM seen ANTI JOIN dim_date USING (date_key)
