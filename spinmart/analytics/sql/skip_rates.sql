-- How often each track is followed by another play within 30 seconds.
SELECT song, artist, count(*) AS plays, count(gap) AS followed,
       count(*) FILTER (gap < 30000) AS skipped, skipped / nullif(followed, 0) AS skip_rate
FROM (
    SELECT *, lead(ts) OVER session - ts::HUGEINT AS gap
    FROM (SELECT DISTINCT userid, sessionid, ts, artist, song FROM event_stg WHERE page = 'NextSong')
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW session AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
)
GROUP BY song, artist
