-- Each JSON record's nine fields, typed, and its status.
WITH documents AS (
    SELECT record_id, received_at,
           CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM transaction_records
), fields AS (
    SELECT record_id, name, (doc ->> ('$.' || name)) AS text
    FROM documents, unnest([
        'transaction_id', 'date', 'customer_id', 'product_sku', 'region',
        'revenue_usd', 'units_sold', 'channel', 'rep_id'
    ]) AS names(name)
), judged AS (
    SELECT record_id, name, text,
           CASE name
               WHEN 'date' THEN TRY_CAST(text AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
                   text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
               WHEN 'revenue_usd' THEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                   AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)
               WHEN 'units_sold' THEN regexp_full_match(text, '-?\d+')
                   AND TRY_CAST(text AS INTEGER) IS NOT NULL
               ELSE true
           END AS fits
    FROM fields
    WHERE text IS NOT NULL AND NOT (name = 'revenue_usd' AND text = 'NaN')
), gathered AS (
    SELECT record_id, bool_and(fits) AS all_fit,
           map_from_entries(list((name, CASE WHEN fits THEN text END))) AS field
    FROM judged
    GROUP BY record_id
)
SELECT record_id, received_at,
       field['transaction_id'] AS transaction_id, field['date']::TIMESTAMP AS date,
       field['customer_id'] AS customer_id, field['product_sku'] AS product_sku,
       field['region'] AS region, field['revenue_usd']::DOUBLE AS revenue_usd,
       field['units_sold']::INTEGER AS units_sold, field['channel'] AS channel,
       field['rep_id'] AS rep_id,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN NOT all_fit THEN 'bad_value' ELSE 'ok' END
           AS status
FROM documents LEFT JOIN gathered USING (record_id)
