-- How many rows each star table is offered, and how many of them break NOT NULL.
SELECT 'songplays' AS table_name, count(*) AS rows_offered,
       count(*) FILTER (starttime IS NULL OR userid IS NULL) AS rows_violating
FROM {{matched_plays}}
UNION ALL
SELECT 'users', count(*), 0 FROM {{user_rows}}
UNION ALL
SELECT 'songs', count(*), count(*) - count(song_id)
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_stg)
UNION ALL
SELECT 'artists', count(*), count(*) - count(artist_id)
FROM (SELECT DISTINCT COLUMNS('^artist_') FROM song_stg)
UNION ALL
SELECT 'time', count(*), count(*) - count(starttime)
FROM (SELECT DISTINCT starttime FROM {{timed_events}})
