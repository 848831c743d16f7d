-- Each user's number of facts, their time span and the longest pause between them.
SELECT userid, count(*) AS plays, min(starttime) AS first_start, max(starttime) AS last_start,
       max(nullif(gap, 0)) AS longest_gap_seconds
FROM (
    SELECT *, date_diff('second', lag(starttime) OVER history, starttime) AS gap
    FROM {{fact_rows}}
    WINDOW history AS (PARTITION BY userid ORDER BY starttime)
)
GROUP BY userid
