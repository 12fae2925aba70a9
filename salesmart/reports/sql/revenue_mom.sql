-- The last two months with sales in the overseas regions.
WITH months AS (
    SELECT sum(total_revenue) AS rev, row_number() OVER (ORDER BY year DESC, month DESC) AS age
    FROM {{monthly_revenue_by_region}}
    WHERE region_name IN ('EMEA', 'APAC')
    GROUP BY year, month
)
SELECT coalesce(sum(rev) FILTER (age = 1), 0) AS current_rev,
       coalesce(sum(rev) FILTER (age = 2), 0) AS prev_rev,
       if(prev_rev > 0, 100 * (current_rev - prev_rev) / prev_rev, 0) AS mom_rev
FROM months
