-- Every cell of both staging tables as text, with whether its column is a text column.
SELECT *, column_name NOT IN (
           'iteminsession', 'length', 'registration', 'sessionid', 'status', 'ts', 'userid',
           'duration', 'year', 'artist_latitude', 'artist_longitude', 'num_songs') AS is_text
FROM (
    SELECT 'event_stg' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM event_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_stg', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
