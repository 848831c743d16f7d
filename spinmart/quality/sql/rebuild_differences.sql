-- The keys whose rows differ in a star built from the different rows of both deliveries.
WITH all_events AS (FROM event_stg UNION FROM event_delta),
all_songs AS (FROM song_stg UNION FROM song_delta),
both_stars AS (
    SELECT false AS is_new, * FROM {{warehouse_rows}}
    UNION ALL SELECT true, *
    FROM (WITH event_stg AS (FROM all_events), song_stg AS (FROM all_songs) FROM {{warehouse_rows}})
),
held AS (
    SELECT table_name, subject, count(*) FILTER (NOT is_new) AS m, count(*) FILTER (is_new) AS n
    FROM both_stars
    WHERE table_name NOT IN ('event_stg', 'song_stg')
    GROUP BY table_name, subject, content
)
SELECT table_name, if(table_name = 'time', subject[:10], subject) AS key_value,
       sum(m)::BIGINT AS rows_old, sum(n)::BIGINT AS rows_new,
       sum(greatest(n - m, 0))::BIGINT AS rows_added, sum(greatest(m - n, 0))::BIGINT AS rows_removed
FROM held
GROUP BY ALL
HAVING rows_added + rows_removed > 0
