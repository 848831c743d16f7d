-- What each file under each backfill prefix gives.
SELECT prefix, files.file_path, count(body) AS rows_loaded, min(ts) AS min_ts, max(ts) AS max_ts
FROM (VALUES ('logs/2020/12/2'), ('logs/2020'), ('logs/2021/')) AS prefixes(prefix)
JOIN (SELECT DISTINCT file_path FROM log_lines) files ON starts_with(file_path, prefix)
LEFT JOIN {{parsed_log_lines}} parsed ON parsed.file_path = files.file_path AND reason IS NULL
GROUP BY ALL
