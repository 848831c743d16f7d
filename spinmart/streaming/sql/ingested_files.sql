-- What each log file gives to staging and to the load error table.
SELECT file_path, count(*) FILTER (reason IS NULL) AS rows_staged,
       count(reason) AS rows_quarantined,
       count(*) FILTER (reason IS NULL AND page = 'NextSong') AS plays,
       count(DISTINCT userid) FILTER (reason IS NULL) AS user_count,
       max(ts) FILTER (reason IS NULL) AS max_ts
FROM {{parsed_log_lines}}
GROUP BY file_path
