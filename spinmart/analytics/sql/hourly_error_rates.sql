-- Each hour's error rate beside that of the 24 hours before it.
SELECT hour_start, requests, failures, failures / requests AS error_rate,
       sum(failures) OVER earlier / sum(requests) OVER earlier AS baseline_rate,
       coalesce(failures >= 5 AND failures * sum(requests) OVER earlier
                > 3 * requests * sum(failures) OVER earlier, false) AS is_spike
FROM (
    SELECT date_trunc('hour', instant) AS hour_start, count(*) AS requests,
           count(*) FILTER (status >= 400) AS failures
    FROM {{timed_events}}
    WHERE ts IS NOT NULL AND status IS NOT NULL
    GROUP BY 1
)
WINDOW earlier AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
