-- The seven tables in load order, with the rows they hold when filled once from staging.
SELECT step_no, table_name, count(content) AS row_count
FROM (
    VALUES (1, 'event_stg'), (2, 'song_stg'), (3, 'songplays'), (4, 'users'), (5, 'songs'),
           (6, 'artists'), (7, 'time')
) AS steps(step_no, table_name)
LEFT JOIN {{warehouse_rows}} USING (table_name)
GROUP BY ALL
