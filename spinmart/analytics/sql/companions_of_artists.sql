-- The five artists that share most of their sessions with each artist.
WITH heard AS {{session_artists}}
SELECT artist, (row_number() OVER ranking)::INTEGER AS place, * EXCLUDE (artist)
FROM (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (any_value(a.artist_sessions + b.artist_sessions) - count(*)) AS similarity
    FROM heard a JOIN heard b USING (userid, sessionid)
    WHERE a.artist <> b.artist
    GROUP BY ALL
    HAVING count(*) >= 2
)
WINDOW ranking AS (PARTITION BY artist ORDER BY similarity DESC, related_artist)
QUALIFY place <= 5
