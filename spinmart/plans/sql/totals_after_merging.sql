-- What each table holds after both deliveries went through merging runs.
WITH all_events AS (FROM event_stg UNION ALL FROM event_delta),
all_songs AS (FROM song_stg UNION ALL FROM song_delta),
stored AS (
    FROM (WITH event_stg AS (FROM all_events), song_stg AS (FROM all_songs) FROM {{warehouse_rows}})
    WHERE table_name <> 'songplays'
    UNION ALL
    SELECT 'songplays', to_json(fact)::VARCHAR, userid::VARCHAR
    FROM (SELECT * EXCLUDE (origin) FROM {{merged_facts}}) fact
)
SELECT table_name, count(content) AS row_count, count(DISTINCT content) AS distinct_rows,
       count(DISTINCT subject) AS distinct_keys
FROM (SELECT table_name FROM {{warehouse_tables}})
LEFT JOIN stored USING (table_name)
GROUP BY table_name
