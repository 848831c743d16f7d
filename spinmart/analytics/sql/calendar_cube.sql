-- Plays and listeners for every subset of weekday, hour and level.
SELECT grouping(weekday, hour, level)::INTEGER AS rolled_up, weekday, hour, level,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM {{fact_rows}}
JOIN {{time_rows}} USING (starttime)
GROUP BY CUBE (weekday, hour, level)
HAVING plays > 0
