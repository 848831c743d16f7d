-- The ten heaviest values of each distribution key.
SELECT table_name,
       (row_number() OVER (whole ORDER BY count(*) DESC, key_value NULLS FIRST))::INTEGER AS place,
       key_value, count(*) AS row_count, count(*) / sum(count(*)) OVER whole AS share,
       count(*) / avg(count(*)) OVER whole AS times_mean
FROM (
    SELECT 'songplays' AS table_name, userid::VARCHAR AS key_value FROM {{fact_rows}}
    UNION ALL SELECT 'songs', artistid FROM {{song_rows}}
    UNION ALL SELECT 'time', year::VARCHAR FROM {{time_rows}}
)
GROUP BY table_name, key_value
WINDOW whole AS (PARTITION BY table_name)
QUALIFY place <= 10
