-- The time dimension.
SELECT DISTINCT starttime, hour(starttime)::SMALLINT AS hour, day(starttime)::SMALLINT AS day,
       week(starttime)::SMALLINT AS week, month(starttime)::SMALLINT AS month,
       year(starttime)::SMALLINT AS year, dayofweek(starttime)::SMALLINT AS weekday
FROM {{timed_events}}
WHERE starttime IS NOT NULL
