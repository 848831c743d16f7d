-- The ten most played songs of each week, with their place in the week before.
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, songid))::INTEGER AS place
    FROM (
        SELECT date_trunc('week', starttime)::DATE AS week_start, songid, count(*) AS plays,
               count(DISTINCT userid) AS listeners
        FROM {{fact_rows}}
        WHERE songid IS NOT NULL
        GROUP BY ALL
    )
)
SELECT now.week_start, now.place, now.songid, now.plays, now.listeners,
       earlier.place AS previous_place
FROM ranked now
LEFT JOIN ranked earlier ON earlier.songid = now.songid AND earlier.week_start = now.week_start - 7
WHERE now.place <= 10
