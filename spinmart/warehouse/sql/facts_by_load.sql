-- The facts of both event deliveries against the staged catalog, without their surrogate ids.
SELECT 1 AS load_no, starttime, userid, songid FROM {{fact_rows}}
UNION ALL
SELECT 2, starttime, userid, songid FROM (WITH event_stg AS (FROM event_delta) FROM {{fact_rows}})
