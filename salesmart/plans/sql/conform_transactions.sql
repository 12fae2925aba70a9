-- Every JSON record, typed, with its status.
SELECT * EXCLUDE (received_at) FROM {{parsed_records}}
