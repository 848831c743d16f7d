-- Each day's greatest number of plays running at once.
WITH plays AS (
    SELECT DISTINCT * FROM {{timed_events}}
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND length <= 86400
),
loads AS (
    SELECT *, (sum(step) OVER (ORDER BY ts))::BIGINT AS running
    FROM (
        SELECT event_day, ts, 1 AS step FROM plays
        UNION ALL SELECT NULL, ts + ceil(length)::BIGINT * 1000, -1 FROM plays
    )
)
SELECT event_day AS play_day, count(*) AS plays, max(running) AS peak_plays,
       first(ts ORDER BY running DESC, ts) AS peak_ts
FROM loads
WHERE step = 1
GROUP BY event_day
