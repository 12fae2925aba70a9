-- Units and revenue per rep in the Americas.
SELECT rep_id, sum(total_units)::BIGINT AS units, sum(total_revenue) AS rev
FROM {{rep_performance_scorecard}}
WHERE region_name IN ('North America', 'LATAM')
GROUP BY rep_id
