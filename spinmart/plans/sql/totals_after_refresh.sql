-- What each table holds after a rebuild from the raw files.
WITH event_stg AS {{loaded_events}}, song_stg AS {{loaded_songs}}
SELECT table_name, row_count, count(DISTINCT content) AS distinct_rows,
       count(DISTINCT subject) AS distinct_keys
FROM {{warehouse_tables}}
LEFT JOIN {{warehouse_rows}} USING (table_name)
GROUP BY ALL
