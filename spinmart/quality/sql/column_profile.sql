-- Nulls, different values and text sizes of every staging column.
SELECT table_name, column_name, count(is_text) AS row_count,
       count(is_text) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       CASE WHEN data_type = 'string' THEN count(*) FILTER (value = '') END AS empty_count,
       CASE WHEN data_type = 'string' THEN max(strlen(value))::INTEGER END AS max_bytes
FROM {{declared_columns}}
LEFT JOIN {{staging_cells}} USING (table_name, column_name)
WHERE table_name IN ('event_stg', 'song_stg')
GROUP BY table_name, column_name, data_type
