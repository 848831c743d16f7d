-- Each user's runs of one level over both deliveries.
WITH levels AS (
    SELECT userid, ts, max(level) AS level
    FROM (FROM event_stg UNION ALL FROM event_delta)
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
),
starts AS (
    FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid, (row_number() OVER history)::INTEGER AS version_no, level, ts AS valid_from,
       lead(ts) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY userid ORDER BY ts)
