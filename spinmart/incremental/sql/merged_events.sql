-- The different events of both deliveries, each with the first load that had it.
SELECT * EXCLUDE (load_no), min(load_no) AS first_load
FROM (SELECT *, 1 AS load_no FROM event_stg UNION ALL SELECT *, 2 FROM event_delta)
GROUP BY ALL
