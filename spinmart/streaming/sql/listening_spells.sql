-- Each user's runs of plays that lie at most half an hour apart.
SELECT userid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays
FROM (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS spell
    FROM (
        SELECT userid, ts, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
        FROM event_stg
        WHERE page = 'NextSong' AND userid IS NOT NULL AND ts > 0
    )
)
GROUP BY userid, spell
