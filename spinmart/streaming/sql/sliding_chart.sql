-- The five most played artists of each 24-hour window; a window starts every six hours.
SELECT window_start, (row_number() OVER ranking)::INTEGER AS place, artist, plays
FROM (
    SELECT epoch_ms((ts // 21600000 - back) * 21600000) AS window_start, artist, count(*) AS plays
    FROM {{timed_events}}, range(4) AS slides(back)
    WHERE page = 'NextSong' AND artist IS NOT NULL AND ts > 0
    GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY window_start ORDER BY plays DESC, artist)
QUALIFY place <= 5
