-- The staged events with their instant, date and start time; ts is null outside years 1 to 9999.
SELECT *, epoch_ms(ts) AS instant, epoch_ms(ts)::DATE AS event_day,
       epoch_ms(ts // 1000 * 1000) AS starttime
FROM (
    SELECT * REPLACE (CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts END AS ts)
    FROM event_stg
)
