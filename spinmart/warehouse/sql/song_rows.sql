-- The songs dimension.
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
FROM song_stg
WHERE song_id IS NOT NULL
