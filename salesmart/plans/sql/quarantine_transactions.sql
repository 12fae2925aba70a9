-- The rows that fail any standard check.
SELECT * FROM {{flagged_transactions}}
WHERE rejected OR duplicate_id OR bad_date OR missing_customer
