-- One row per artist id, by the votes of its different catalog records.
WITH votes AS (SELECT DISTINCT * FROM song_stg WHERE artist_id IS NOT NULL),
names AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
    FROM votes WHERE artist_name <> '' GROUP BY 1, 2 ORDER BY count(*) DESC, 2
),
towns AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location
    FROM votes WHERE artist_location <> '' GROUP BY 1, 2 ORDER BY count(*) DESC, 2
),
homes AS (
    SELECT DISTINCT ON (artist_id)
           artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM votes
    WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
    GROUP BY 1, 2, 3
    ORDER BY count(*) DESC, 2, 3
)
SELECT artist_id AS artistid, name, location, latitude, longitude, records
FROM (SELECT artist_id, count(*) AS records FROM votes GROUP BY 1)
LEFT JOIN names USING (artist_id)
LEFT JOIN towns USING (artist_id)
LEFT JOIN homes USING (artist_id)
