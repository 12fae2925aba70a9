-- Rejected rows and their faults per channel and rep.
SELECT channel, rep_id, count(*) AS records, count(*) - count(transaction_id) AS null_ids,
       count(*) - count(date) AS null_dates, count(*) - count(revenue_usd) AS null_revenues,
       count(*) FILTER (bad_revenue) AS out_of_range, count(*) FILTER (landed.rejected) AS rejected,
       100 * count(*) FILTER (landed.rejected) / count(*) AS rejected_pct
FROM {{flagged_transactions}} AS landed
GROUP BY channel, rep_id
