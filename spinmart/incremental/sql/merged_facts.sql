-- One fact per different play and different catalog entry of both deliveries, without its id.
WITH events AS {{merged_events}},
entries AS (
    SELECT title, artist_name, song_id, artist_id, min(load_no) AS first_load
    FROM (SELECT *, 1 AS load_no FROM song_stg UNION ALL SELECT *, 2 FROM song_delta)
    GROUP BY ALL
)
SELECT starttime, userid, level, song_id AS songid, artist_id AS artistid, sessionid, location,
       useragent,
       CASE WHEN plays.first_load = 2 THEN 'new_play'
            WHEN entries.first_load = 2 THEN 'late_song'
            ELSE 'initial' END AS origin
FROM (WITH event_stg AS (FROM events) FROM {{timed_events}}) plays
JOIN entries ON song = title AND artist = artist_name
WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL
