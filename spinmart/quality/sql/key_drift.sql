-- The top-level keys of the raw JSON objects, by kind of value.
WITH objects AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source) AS objects
    FROM (SELECT 'logs' AS source, body FROM log_lines UNION ALL SELECT 'songs', body FROM song_files)
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
)
SELECT source, entry.key AS json_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(entry.type)
            ELSE 'number' END AS kind,
       count(*) AS records, count(*) / any_value(objects) AS share
FROM objects, json_each(body) AS entry
GROUP BY ALL
