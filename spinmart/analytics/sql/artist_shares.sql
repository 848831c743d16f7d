-- Each artist's monthly share, with plays and with listeners weighing the same.
SELECT month_start, artistid, count(*) AS plays, count(DISTINCT userid) AS listeners,
       count(*) / any_value(month_plays) AS pooled_share,
       sum(1 / user_plays) / any_value(month_users) AS listener_share
FROM (
    SELECT *, date_trunc('month', starttime)::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS month_plays,
           count(DISTINCT userid) OVER (PARTITION BY month_start) AS month_users,
           count(*) OVER (PARTITION BY month_start, userid) AS user_plays
    FROM {{fact_rows}}
    WHERE artistid IS NOT NULL
)
GROUP BY ALL
