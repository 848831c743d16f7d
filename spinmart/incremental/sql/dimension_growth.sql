-- How each dimension grows when the second delivery's unseen rows are inserted.
WITH both_loads AS (
    SELECT table_name, content, subject, bool_or(load_no = 1) AS is_stored,
           bool_or(load_no = 2) AS is_offered
    FROM (
        SELECT *, 1 AS load_no FROM {{warehouse_rows}}
        UNION ALL
        SELECT *, 2 FROM (
            WITH event_stg AS (FROM event_delta), song_stg AS (FROM song_delta)
            FROM {{warehouse_rows}}
        )
    )
    GROUP BY ALL
)
SELECT table_name, count(*) FILTER (is_stored) AS rows_before,
       count(*) FILTER (is_offered) AS rows_offered,
       count(*) FILTER (NOT is_stored) AS rows_inserted, count(content) AS rows_after,
       count(DISTINCT subject) - count(DISTINCT subject) FILTER (is_stored) AS new_keys
FROM (VALUES ('users'), ('songs'), ('artists'), ('time')) AS dimensions(table_name)
LEFT JOIN both_loads USING (table_name)
GROUP BY table_name
