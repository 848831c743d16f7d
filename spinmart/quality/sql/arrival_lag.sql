-- Good log records by the day they arrived and by how late they were.
SELECT arrived_at::DATE AS arrival_day, (arrival_day - epoch_ms(ts)::DATE)::INTEGER AS days_late,
       count(*) AS records, count(DISTINCT file_path) AS files, count(*) FILTER (copy > 1) AS resent
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY artist, auth, firstname, gender, iteminsession, lastname, length, level,
                     location, method, page, registration, sessionid, song, status, ts, useragent,
                     userid
        ORDER BY arrived_at, file_path, line_no
    ) AS copy
    FROM {{parsed_log_lines}}
    WHERE reason IS NULL AND ts BETWEEN -62135596800000 AND 253402300799999
)
GROUP BY ALL
