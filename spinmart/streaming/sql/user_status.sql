-- Each user's latest level and location, time span and plays.
SELECT userid, last(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS level,
       last(location ORDER BY ts, location) FILTER (location IS NOT NULL) AS location,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (page = 'NextSong') AS plays
FROM event_stg
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid
