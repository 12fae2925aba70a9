-- The published figures of each growth response that has no broken item.
WITH responses AS (
    SELECT payload_id, (TRY_CAST(body AS JSON) -> '$[1]') AS listed FROM indicator_payloads
), items AS (
    SELECT payload_id, unnest(json_extract(listed, '$[*]')) AS item
    FROM responses
    WHERE json_type(listed) = 'ARRAY'
), texts AS (
    SELECT payload_id, json_keys(item) AS fields, (item ->> '$.countryiso3code') AS code,
           (item ->> '$.date') AS year, (item ->> '$.value') AS figure
    FROM items
), usable AS (
    SELECT * FROM texts
    QUALIFY bool_and(coalesce(
        list_contains(fields, 'value') AND (figure IS NULL OR (
            regexp_full_match(figure, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(figure AS DOUBLE))
            AND regexp_full_match(year, '\d{4}') AND list_contains(fields, 'countryiso3code'))),
        false)) OVER (PARTITION BY payload_id)
)
SELECT payload_id, code AS country_code, make_timestamp(year::INTEGER, 1, 1, 0, 0, 0) AS date,
       figure::DOUBLE AS gdp_growth
FROM usable
WHERE figure IS NOT NULL
