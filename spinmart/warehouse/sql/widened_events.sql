-- The staged events, and the good records of the raw logs with three further fields.
WITH fields AS (
    SELECT * EXCLUDE (file_path, line_no, arrived_at, body, column_name, reason, object),
           nullif(object ->> '$.client.build', '') AS build,
           object ->> '$.client.flags[0]' AS client_flag, object ->> '$.offline' AS offline
    FROM (SELECT *, if(reason IS NULL, body, NULL) AS object FROM {{parsed_log_lines}})
    WHERE reason IS NULL
)
SELECT *, NULL::BIGINT AS client_build, NULL::VARCHAR AS client_flag, NULL::VARCHAR AS offline
FROM event_stg
UNION ALL BY NAME
SELECT * EXCLUDE (build), try_cast(build AS BIGINT) AS client_build
FROM fields
WHERE build IS NULL OR try_cast(build AS DECIMAL(38, 15)) % 1 = 0
