-- Catalog songs and their plays by release decade.
SELECT decade, count(DISTINCT song_id) AS songs, count(DISTINCT songid) AS played_songs,
       count(songid) AS plays, played_songs / songs AS played_share
FROM (
    SELECT song_id, coalesce(max(year) FILTER (year > 0) // 10 * 10, -1) AS decade
    FROM song_stg
    WHERE song_id IS NOT NULL
    GROUP BY song_id
)
LEFT JOIN {{fact_rows}} ON songid = song_id
GROUP BY decade
