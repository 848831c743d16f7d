-- What each folder stores when one bad record fails it whole.
WITH files AS (
    SELECT 'logs' AS source, file_path FROM log_lines
    UNION SELECT 'songs', file_path FROM song_files
),
parsed AS (
    SELECT 'logs' AS source, file_path, body, reason FROM {{parsed_log_lines}}
    UNION ALL SELECT 'songs', file_path, body, reason FROM {{parsed_song_files}}
)
SELECT source, regexp_replace(file_path, '/?[^/]*$', '') AS folder, count(body) AS records,
       count(reason) AS bad_records,
       CASE WHEN count(reason) = 0 THEN count(body) ELSE 0 END AS rows_stored
FROM files
LEFT JOIN parsed USING (source, file_path)
GROUP BY source, folder
