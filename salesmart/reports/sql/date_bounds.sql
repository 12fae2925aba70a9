-- The mart's first and last day, or the 30 days to the year end.
SELECT coalesce(min(date), DATE '2025-06-30' - 30) AS start_date,
       coalesce(max(date), DATE '2025-06-30') AS end_date
FROM dim_date
