-- Moves between pages within sessions, and their median duration.
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       median(gap::DOUBLE) AS median_gap_ms
FROM (
    SELECT page AS from_page, lead(page) OVER session AS to_page,
           lead(ts) OVER session - ts::HUGEINT AS gap
    FROM (SELECT DISTINCT userid, sessionid, ts, iteminsession, page FROM event_stg)
    WHERE COLUMNS(* EXCLUDE (iteminsession)) IS NOT NULL
    WINDOW session AS (PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, page)
)
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
