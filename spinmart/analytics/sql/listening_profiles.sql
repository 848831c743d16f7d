-- Each listener's volume, variety, favourite artist and longest daily streak.
WITH plays AS (FROM {{timed_events}} WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL),
favourites AS (
    SELECT DISTINCT ON (userid) userid, artist AS top_artist
    FROM plays WHERE artist IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, 2
),
streaks AS (
    SELECT DISTINCT ON (userid) userid, count(DISTINCT event_day)::INTEGER AS longest_streak
    FROM (
        SELECT *, event_day - (dense_rank() OVER (PARTITION BY userid ORDER BY event_day))::INTEGER AS run
        FROM plays
    )
    GROUP BY userid, run
    ORDER BY longest_streak DESC
)
SELECT userid, count(*) AS plays,
       coalesce(sum(length) FILTER (isfinite(length) AND length > 0), 0) AS track_seconds,
       count(DISTINCT artist) AS artists, top_artist,
       count(DISTINCT event_day)::INTEGER AS play_days, longest_streak
FROM plays
JOIN streaks USING (userid)
LEFT JOIN favourites USING (userid)
GROUP BY ALL
