-- Every song file that is not blank, with its typed columns and the reason why it is bad, if it is.
WITH staging(ordinal, name, kind) AS (
    VALUES (1, 'song_id', 'text'), (2, 'title', 'text'), (3, 'duration', 'double'),
           (4, 'year', 'int'), (5, 'artist_id', 'text'), (6, 'artist_name', 'text'),
           (7, 'artist_latitude', 'float'), (8, 'artist_longitude', 'float'),
           (9, 'artist_location', 'text'), (10, 'num_songs', 'int')
),
records AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM song_files
    WHERE regexp_matches(body, '\S')
),
cells AS (
    SELECT records.*, ordinal, name, kind,
           json_extract_string(object, '/' || name) AS text,
           CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN text END AS number,
           CASE WHEN try_cast(number AS DECIMAL(38, 15)) % 1 = 0
                THEN try_cast(number AS DECIMAL(38, 15)) END AS whole,
           CASE kind
               WHEN 'text' THEN text
               WHEN 'int' THEN try_cast(whole AS INTEGER)::VARCHAR
               WHEN 'float' THEN CASE WHEN isfinite(try_cast(number AS FLOAT)) THEN number END
               WHEN 'double' THEN CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN number END
           END AS value
    FROM records, staging
),
wide AS (
    SELECT file_path, body, object, list(value ORDER BY ordinal) AS v,
           arg_min(name, ordinal) FILTER (value IS NULL AND text <> '') AS column_name
    FROM cells
    GROUP BY ALL
)
SELECT file_path, body, column_name,
       CASE WHEN object IS NULL THEN 'not_an_object'
            WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason,
       v[1] AS song_id, v[2] AS title, v[3]::DOUBLE AS duration, v[4]::INTEGER AS year,
       v[5] AS artist_id, v[6] AS artist_name, v[7]::DOUBLE::FLOAT AS artist_latitude,
       v[8]::DOUBLE::FLOAT AS artist_longitude, v[9] AS artist_location,
       v[10]::INTEGER AS num_songs
FROM wide
