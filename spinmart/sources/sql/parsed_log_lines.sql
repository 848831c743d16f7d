-- Every log line that is not blank, with its typed columns and the reason why it is bad, if it is.
WITH staging(ordinal, name, kind) AS (
    VALUES (1, 'artist', 'text'), (2, 'auth', 'text'), (3, 'firstname', 'text'),
           (4, 'gender', 'text'), (5, 'iteminsession', 'int'), (6, 'lastname', 'text'),
           (7, 'length', 'double'), (8, 'level', 'text'), (9, 'location', 'text'),
           (10, 'method', 'text'), (11, 'page', 'text'), (12, 'registration', 'bigint'),
           (13, 'sessionid', 'bigint'), (14, 'song', 'text'), (15, 'status', 'int'),
           (16, 'ts', 'bigint'), (17, 'useragent', 'text'), (18, 'userid', 'bigint')
),
records AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM log_lines
    WHERE regexp_matches(body, '\S')
),
cells AS (
    SELECT records.*, ordinal, name, kind,
           json_extract_string(object, '/' || nullif(
               regexp_extract(json_path, '^\$(?:\.|\['')(\w+)(?:''\])?$', 1), '')) AS text,
           CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN text END AS number,
           CASE WHEN try_cast(number AS DECIMAL(38, 15)) % 1 = 0
                THEN try_cast(number AS DECIMAL(38, 15)) END AS whole,
           CASE kind
               WHEN 'text' THEN text
               WHEN 'int' THEN try_cast(whole AS INTEGER)::VARCHAR
               WHEN 'bigint' THEN try_cast(whole AS BIGINT)::VARCHAR
               WHEN 'double' THEN CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN number END
           END AS value
    FROM records, staging LEFT JOIN log_paths USING (ordinal)
),
wide AS (
    SELECT file_path, line_no, arrived_at, body, object, list(value ORDER BY ordinal) AS v,
           arg_min(name, ordinal) FILTER (value IS NULL AND text <> '') AS column_name
    FROM cells
    GROUP BY ALL
)
SELECT file_path, line_no, arrived_at, body, column_name,
       CASE WHEN object IS NULL THEN 'not_an_object'
            WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason,
       v[1] AS artist, v[2] AS auth, v[3] AS firstname, v[4] AS gender,
       v[5]::INTEGER AS iteminsession, v[6] AS lastname, v[7]::DOUBLE AS length, v[8] AS level,
       v[9] AS location, v[10] AS method, v[11] AS page, v[12]::BIGINT AS registration,
       v[13]::BIGINT AS sessionid, v[14] AS song, v[15]::INTEGER AS status, v[16]::BIGINT AS ts,
       v[17] AS useragent, v[18]::BIGINT AS userid
FROM wide
