-- Loading batches as they land ends like loading them together.
SELECT * FROM {{transform_and_load}}
