-- What each table holds after a reset, two loads, another reset and a load of the second delivery.
WITH stored AS (
    SELECT 2 AS run_no, * FROM {{warehouse_rows}}
    UNION ALL SELECT 3, * FROM {{rows_after_two_loads}}
    UNION ALL SELECT 5, *
    FROM (WITH event_stg AS (FROM event_delta), song_stg AS (FROM song_delta) FROM {{warehouse_rows}})
)
SELECT run_no, table_name, count(content) AS row_count,
       if(table_name = 'songplays', count(content), count(DISTINCT subject)) AS distinct_keys
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS run_no, table_name FROM {{warehouse_tables}})
LEFT JOIN stored USING (run_no, table_name)
GROUP BY run_no, table_name
