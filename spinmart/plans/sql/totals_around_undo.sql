-- What each table holds after two loads, and after the second is taken back.
WITH stored AS (
    SELECT true AS is_before, * FROM {{rows_after_two_loads}}
    UNION ALL SELECT false, * FROM {{warehouse_rows}}
)
SELECT table_name, count(content) FILTER (is_before) AS rows_before, row_count AS rows_after,
       count(DISTINCT content) FILTER (is_before) AS distinct_before,
       count(DISTINCT content) FILTER (NOT is_before) AS distinct_after
FROM {{warehouse_tables}}
LEFT JOIN stored USING (table_name)
GROUP BY ALL
