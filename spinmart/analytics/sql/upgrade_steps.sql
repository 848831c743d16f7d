-- How many users reach each step from a free play to a paid one, by the week of the first step.
WITH e AS (FROM {{timed_events}} WHERE userid IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT userid, min(ts) AS t1 FROM e WHERE page = 'NextSong' AND level = 'free' GROUP BY 1),
s2 AS (
    SELECT userid, min(ts) AS t2 FROM e JOIN s1 USING (userid)
    WHERE page = 'Plans' AND ts > t1 GROUP BY 1
),
s3 AS (
    SELECT userid, min(ts) AS t3 FROM e JOIN s2 USING (userid)
    WHERE page = 'UpgradeDone' AND ts > t2 GROUP BY 1
),
s4 AS (
    SELECT userid, min(ts) AS t4 FROM e JOIN s3 USING (userid)
    WHERE page = 'NextSong' AND level = 'paid' AND ts > t3 GROUP BY 1
)
SELECT date_trunc('week', epoch_ms(t1))::DATE AS week_start, count(t1) AS listened,
       count(t2) AS saw_plans, count(t3) AS upgraded, count(t4) AS played_paid,
       avg((t3 - t1) / 3600000) AS mean_hours_to_upgrade
FROM s1 LEFT JOIN s2 USING (userid) LEFT JOIN s3 USING (userid) LEFT JOIN s4 USING (userid)
GROUP BY 1
