-- What became of each day's events in the fact join.
SELECT event_day, count(*) AS event_count, count(*) FILTER (is_play) AS plays,
       count(*) FILTER (is_play AND matches = 0) AS unmatched,
       count(*) FILTER (is_play AND matches > 0 AND NOT is_complete) AS rejected,
       count(*) FILTER (is_play AND matches > 0 AND is_complete) AS loaded,
       count(*) FILTER (is_play AND matches > 1 AND is_complete) AS multiplied,
       coalesce(sum(matches) FILTER (is_play AND is_complete), 0)::BIGINT AS fact_rows
FROM (
    SELECT event_day, page = 'NextSong' AS is_play,
           ts IS NOT NULL AND userid IS NOT NULL AS is_complete,
           (SELECT count(*) FROM song_stg WHERE title = e.song AND artist_name = e.artist) AS matches
    FROM {{timed_events}} e
)
GROUP BY event_day
