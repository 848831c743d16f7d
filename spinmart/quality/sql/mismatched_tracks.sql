-- The played tracks that do not have exactly one catalog record.
SELECT song, artist, plays, listeners, count(title) AS catalog_rows,
       count(DISTINCT song_id) AS song_ids,
       CASE WHEN NOT EXISTS (FROM song_stg known WHERE known.artist_name = artist)
            THEN 'unknown_artist'
            WHEN catalog_rows = 0 THEN 'unknown_title'
            WHEN song_ids > 1 THEN 'ambiguous'
            ELSE 'repeated' END AS cause
FROM (
    SELECT song, artist, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM event_stg
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN song_stg ON title = song AND artist_name = artist
GROUP BY song, artist, plays, listeners
HAVING catalog_rows <> 1
