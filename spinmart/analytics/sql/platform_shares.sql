-- Each month's plays by the platform that the user agent names.
WITH named AS (
    SELECT *, CASE WHEN contains(useragent, '(')
                   THEN replace(useragent[strpos(useragent, '(') + 1:], ';', ')') END AS rest,
           CASE WHEN contains(rest, ')') THEN trim(split_part(rest, ')', 1), ' ') END AS part
    FROM {{fact_rows}}
)
SELECT *, plays / sum(plays) OVER (PARTITION BY month_start) AS share
FROM (
    SELECT date_trunc('month', starttime)::DATE AS month_start,
           coalesce(nullif(part, ''), 'unknown') AS platform, count(*) AS plays,
           count(DISTINCT userid) AS listeners
    FROM named
    GROUP BY ALL
)
