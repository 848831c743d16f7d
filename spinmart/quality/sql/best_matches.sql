-- Each play with its best candidate among the songs that are equal apart from case and spacing.
SELECT ts, userid, sessionid, song, artist, song_id AS songid,
       CASE WHEN song_id IS NULL THEN 'none'
            WHEN title = song AND artist_name = artist THEN 'exact'
            ELSE 'folded' END AS match_kind
FROM (
    SELECT *, row_number() OVER () AS play
    FROM event_stg
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL
)
LEFT JOIN song_stg
    ON song_id IS NOT NULL
    AND regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g')
        = regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g')
    AND regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
        = regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
QUALIFY 1 = row_number() OVER (
    PARTITION BY play
    ORDER BY match_kind,
             CASE WHEN isfinite(duration - length) THEN abs(duration - length) END NULLS LAST,
             song_id
)
