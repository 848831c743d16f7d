-- What strict inserts store from each of the two deliveries.
SELECT *, CASE WHEN rows_violating = 0 THEN rows_offered ELSE 0 END AS rows_stored
FROM (
    SELECT 'staged' AS batch, * FROM {{strict_insert_offers}}
    UNION ALL
    SELECT 'delta', * FROM (
        WITH event_stg AS (FROM event_delta), song_stg AS (FROM song_delta)
        FROM {{strict_insert_offers}}
    )
)
