-- The good records of the raw event logs.
SELECT * EXCLUDE (file_path, line_no, arrived_at, body, column_name, reason)
FROM {{parsed_log_lines}}
WHERE reason IS NULL
