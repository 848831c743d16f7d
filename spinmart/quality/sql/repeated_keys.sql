-- The dimension keys that have several rows, and the columns in which these differ.
WITH cells AS (
    SELECT 'users' AS table_name, userid AS key_value, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{user_rows}})
    UNPIVOT INCLUDE NULLS (value FOR name IN (firstname, lastname, gender, level))
    UNION ALL
    SELECT 'songs', songid, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{song_rows}})
    UNPIVOT INCLUDE NULLS (value FOR name IN (title, artistid, year, duration))
    UNION ALL
    SELECT 'artists', artistid, attribute, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{artist_rows}})
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (name, location, latitude, longitude))
)
SELECT table_name, key_value, row_count, string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (
    SELECT table_name, key_value, name, count(*) AS row_count
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
)
GROUP BY ALL
