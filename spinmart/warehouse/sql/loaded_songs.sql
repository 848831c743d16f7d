-- The good records of the raw catalog files.
SELECT * EXCLUDE (file_path, body, column_name, reason)
FROM {{parsed_song_files}}
WHERE reason IS NULL
