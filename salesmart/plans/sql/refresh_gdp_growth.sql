-- The figures of the newest fetch that has any.
SELECT country_code, date, gdp_growth
FROM {{flatten_indicator}} JOIN indicator_payloads USING (payload_id)
QUALIFY fetched_at = max(fetched_at) OVER ()
