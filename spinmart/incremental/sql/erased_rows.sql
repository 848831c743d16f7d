-- What erasing the closed accounts removes from each table, and what it leaves.
WITH closed AS (
    SELECT DISTINCT userid::VARCHAR AS closed_user
    FROM (FROM event_stg UNION ALL FROM event_delta)
    WHERE page = 'CloseAccount'
)
SELECT table_name, count(content) AS rows_before, count(closed_user) AS rows_deleted,
       rows_before - rows_deleted AS rows_after, count(DISTINCT closed_user) AS users_deleted,
       count(DISTINCT subject) - users_deleted AS users_after
FROM (VALUES ('event_stg'), ('songplays'), ('users')) AS erased(table_name)
LEFT JOIN {{warehouse_rows}} USING (table_name)
LEFT JOIN closed ON closed_user = subject
GROUP BY table_name
