-- The days of each price response in which every day and field is readable.
WITH responses AS (
    SELECT payload_id, symbol, (TRY_CAST(body AS JSON) -> '$."Time Series (Daily)"') AS series
    FROM price_payloads
), days AS (
    SELECT payload_id, symbol, unnest(json_keys(series)) AS day,
           unnest(json_extract(series, '$.*')) AS bar
    FROM responses
    WHERE json_type(series) = 'OBJECT'
), texts AS (
    SELECT payload_id, symbol, day, (bar ->> '$."5. volume"') AS traded,
           json_extract_string(
               bar, ['$."1. open"', '$."2. high"', '$."3. low"', '$."4. close"']) AS price
    FROM days
), usable AS (
    SELECT * FROM texts
    QUALIFY bool_and(coalesce(
        regexp_full_match(day, '\d{4}-\d\d-\d\d') AND TRY_CAST(day AS DATE) IS NOT NULL
        AND regexp_full_match(traded, '-?\d+') AND TRY_CAST(traded AS BIGINT) IS NOT NULL
        AND len([p FOR p IN price IF regexp_full_match(p, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                                   AND isfinite(TRY_CAST(p AS DOUBLE))]) = 4,
        false)) OVER (PARTITION BY payload_id)
)
SELECT payload_id, symbol, day::TIMESTAMP AS date, price[1]::DOUBLE AS open,
       price[2]::DOUBLE AS high, price[3]::DOUBLE AS low, price[4]::DOUBLE AS close,
       traded::BIGINT AS volume
FROM usable
