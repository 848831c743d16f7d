-- Every row of a warehouse into which both deliveries were loaded by append runs.
WITH all_events AS (FROM event_stg UNION ALL FROM event_delta),
all_songs AS (FROM song_stg UNION ALL FROM song_delta)
FROM {{warehouse_rows}} WHERE table_name NOT IN ('event_stg', 'song_stg')
UNION ALL
FROM (WITH event_stg AS (FROM all_events), song_stg AS (FROM all_songs) FROM {{warehouse_rows}})
