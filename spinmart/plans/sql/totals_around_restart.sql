-- What each table holds when a run is stopped after step 4, and when it has been restarted.
SELECT step_no, table_name, CASE WHEN step_no <= 4 THEN row_count ELSE 0 END AS rows_at_stop,
       row_count AS rows_final
FROM {{warehouse_tables}}
