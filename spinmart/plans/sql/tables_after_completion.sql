-- The tables of a database that held only staging and users, once the others are created.
SELECT table_name, table_name NOT IN ('event_stg', 'song_stg', 'users') AS created, column_count,
       CASE WHEN created THEN 0 ELSE row_count END AS row_count
FROM {{warehouse_tables}}
JOIN (SELECT table_name, count(*)::INTEGER AS column_count FROM {{declared_columns}} GROUP BY ALL)
USING (table_name)
