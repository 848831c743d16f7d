-- Every pair of a play and a catalog record, including those that break NOT NULL.
SELECT starttime, userid, level, song_id AS songid, artist_id AS artistid, sessionid, location,
       useragent
FROM {{timed_events}}
JOIN song_stg ON song = title AND artist = artist_name
WHERE page = 'NextSong'
