-- How the facts' keys meet the rows of each dimension.
WITH fact_keys AS (
    SELECT unnest(['users', 'songs', 'artists', 'time']) AS table_name,
           unnest([userid::VARCHAR, songid, artistid, starttime::VARCHAR]) AS subject
    FROM {{fact_rows}}
),
dimension_keys AS (SELECT table_name, subject, count(*) AS matches FROM {{warehouse_rows}} GROUP BY ALL),
matched AS (
    SELECT table_name, subject, coalesce(matches, 0) AS matches
    FROM fact_keys LEFT JOIN dimension_keys USING (table_name, subject)
),
unused AS (
    SELECT table_name, count(*) AS unused_keys
    FROM dimension_keys ANTI JOIN fact_keys USING (table_name, subject)
    GROUP BY table_name
)
SELECT table_name, count(matches) AS facts, count(matches) - count(subject) AS keyless,
       count(subject) FILTER (matches = 0) AS orphaned, count(*) FILTER (matches > 1) AS multiplied,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows,
       coalesce(any_value(unused_keys), 0) AS unused_keys
FROM (VALUES ('users'), ('songs'), ('artists'), ('time')) AS dimensions(table_name)
LEFT JOIN matched USING (table_name)
LEFT JOIN unused USING (table_name)
GROUP BY table_name
