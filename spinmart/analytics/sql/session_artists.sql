-- The different artists of each session, with the number of sessions that hold each artist.
SELECT *, count(*) OVER (PARTITION BY artist) AS artist_sessions
FROM (SELECT DISTINCT userid, sessionid, artist FROM event_stg WHERE page = 'NextSong')
WHERE COLUMNS(*) IS NOT NULL
