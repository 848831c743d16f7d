-- What each table holds before and after the raw files are loaded into a filled warehouse.
WITH all_events AS (FROM event_stg UNION ALL BY NAME FROM {{loaded_events}}),
all_songs AS (FROM song_stg UNION ALL BY NAME FROM {{loaded_songs}}),
stored AS (
    FROM {{warehouse_rows}} WHERE table_name NOT IN ('event_stg', 'song_stg')
    UNION ALL
    FROM (WITH event_stg AS (FROM all_events), song_stg AS (FROM all_songs) FROM {{warehouse_rows}})
)
SELECT table_name, row_count AS rows_before, count(content) AS rows_after,
       count(DISTINCT content) AS distinct_rows
FROM {{warehouse_tables}}
LEFT JOIN stored USING (table_name)
GROUP BY ALL
