-- Artists, plays and listeners per five-degree cell of the artists' homes.
SELECT (floor(artist_latitude::DOUBLE / 5) * 5)::INTEGER AS cell_latitude,
       (floor(artist_longitude::DOUBLE / 5) * 5)::INTEGER AS cell_longitude,
       count(DISTINCT artist_id) AS artists, count(artistid) AS plays,
       count(DISTINCT userid) AS listeners
FROM (
    SELECT DISTINCT ON (artist_id) artist_id, artist_latitude, artist_longitude
    FROM song_stg
    WHERE artist_id IS NOT NULL
      AND artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
    ORDER BY artist_latitude, artist_longitude
)
LEFT JOIN {{fact_rows}} ON artistid = artist_id
GROUP BY ALL
