-- Plays, listeners and artists per month, gender, level and release decade.
WITH genders AS (
    SELECT userid, if(count(DISTINCT gender) = 1, max(gender), NULL) AS gender
    FROM {{user_rows}}
    GROUP BY userid
),
decades AS (
    SELECT songid, max(year) // 10 * 10 AS released FROM {{song_rows}} WHERE year > 0 GROUP BY songid
)
SELECT year, month, gender, level, coalesce(released, -1) AS decade, count(*) AS plays,
       count(DISTINCT userid) AS listeners, count(DISTINCT artistid) AS artists
FROM {{fact_rows}}
JOIN {{time_rows}} USING (starttime)
LEFT JOIN genders USING (userid)
LEFT JOIN decades USING (songid)
GROUP BY ALL
