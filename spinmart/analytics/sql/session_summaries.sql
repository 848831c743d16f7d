-- The span, counts, and first and last page of each signed-in session.
SELECT userid, sessionid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM event_stg
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
