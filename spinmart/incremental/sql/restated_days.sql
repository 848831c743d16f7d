-- The daily summary of the different plays of both deliveries.
WITH events AS (
    SELECT * EXCLUDE (load_no), min(load_no) AS first_load, max(load_no) AS last_load
    FROM (SELECT *, 1 AS load_no FROM event_stg UNION ALL SELECT *, 2 FROM event_delta)
    GROUP BY ALL
)
SELECT event_day AS play_day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT userid) AS listeners, count(*) FILTER (first_load = 1) AS plays_before,
       max(last_load) = 2 AS restated
FROM (WITH event_stg AS (FROM events) FROM {{timed_events}})
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY event_day
