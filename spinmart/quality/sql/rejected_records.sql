-- Every raw record that cannot be loaded.
SELECT 'logs' AS source, file_path, line_no, reason, column_name, body
FROM {{parsed_log_lines}}
WHERE reason IS NOT NULL
UNION ALL
SELECT 'songs', file_path, 1, reason, column_name, body
FROM {{parsed_song_files}}
WHERE reason IS NOT NULL
