-- All frequent sets of two or more artists, each grown by the artists that sort after its own.
WITH RECURSIVE heard AS {{session_artists}},
overall AS (SELECT count(DISTINCT (userid, sessionid)) AS all_sessions FROM heard),
holders AS (
    SELECT userid, sessionid, [artist] AS artists FROM heard WHERE artist_sessions >= 10
    UNION ALL
    SELECT userid, sessionid, list_append(artists, artist)
    FROM holders JOIN heard USING (userid, sessionid), overall
    WHERE artist > artists[-1]
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= greatest(10, all_sessions / 1000)
)
SELECT artists, len(artists)::INTEGER AS set_size, count(*) AS sessions,
       count(*) / (FROM overall) AS support
FROM holders
WHERE len(artists) > 1
GROUP BY artists
