-- The different users of the 1, 7 and 30 days that end with each active day.
WITH active AS (
    SELECT DISTINCT userid, event_day AS day, min(event_day) OVER (PARTITION BY userid) AS first_day
    FROM {{timed_events}}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT event_day, count(*) FILTER (day = event_day) AS active_1d,
       count(DISTINCT userid) FILTER (day > event_day - 7) AS active_7d,
       count(DISTINCT userid) AS active_30d, count(*) FILTER (first_day = event_day) AS new_users
FROM (SELECT DISTINCT day AS event_day FROM active)
JOIN active ON day BETWEEN event_day - 29 AND event_day
GROUP BY event_day
