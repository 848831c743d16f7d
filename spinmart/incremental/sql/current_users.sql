-- Each user's latest row over both deliveries, and what the second one did to it.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY userid ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC
    ) AS age
    FROM (SELECT *, 1 AS load_no FROM event_stg UNION ALL SELECT *, 2 FROM event_delta)
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
earlier AS (SELECT DISTINCT ON (userid) * FROM ranked WHERE load_no = 1 ORDER BY age)
SELECT userid, n.firstname, n.lastname, n.gender, n.level, n.ts AS last_ts,
       CASE WHEN o.ts IS NULL THEN 'inserted'
            WHEN [n.firstname, n.lastname, n.gender, n.level]
                 IS DISTINCT FROM [o.firstname, o.lastname, o.gender, o.level] THEN 'changed'
            ELSE 'kept' END AS outcome
FROM ranked n
LEFT JOIN earlier o USING (userid)
WHERE n.age = 1
