-- Each valid version once.
SELECT DISTINCT * EXCLUDE (batch_at) FROM {{valid_transactions}}
