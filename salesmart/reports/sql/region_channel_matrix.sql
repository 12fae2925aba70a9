-- Revenue per region, with a column for each main channel.
SELECT region_name,
       sum(if(channel = 'Direct', revenue_usd, 0)) AS direct,
       sum(if(channel = 'Online', revenue_usd, 0)) AS online,
       sum(if(channel = 'Partner', revenue_usd, 0)) AS partner,
       sum(if(channel = 'Retail', revenue_usd, 0)) AS retail
FROM {{wide_sales}}
WHERE region_name <> 'Unknown' AND channel IN ('Direct', 'Online', 'Partner', 'Retail')
GROUP BY region_name
