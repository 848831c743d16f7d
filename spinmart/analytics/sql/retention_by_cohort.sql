-- The active users of each registration week in each later week.
WITH members AS (
    SELECT userid, date_trunc('week', epoch_ms(min(registration)))::DATE AS cohort_week
    FROM event_stg
    WHERE userid IS NOT NULL AND registration BETWEEN -62135596800000 AND 253402300799999
    GROUP BY userid
)
SELECT cohort_week, ((event_day - cohort_week) // 7)::INTEGER AS week_offset, cohort_users,
       count(DISTINCT userid) AS active_users, active_users / cohort_users AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users FROM members)
JOIN {{timed_events}} USING (userid)
WHERE event_day >= cohort_week
GROUP BY cohort_week, week_offset, cohort_users
