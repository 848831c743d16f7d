-- Active seconds and plays per calendar year and ISO week.
SELECT year, week, count(DISTINCT t.starttime) AS instants, min(t.starttime) AS first_start,
       max(t.starttime) AS last_start, count(DISTINCT f.starttime) AS instants_played,
       count(f.starttime) AS plays
FROM {{time_rows}} t
LEFT JOIN {{fact_rows}} f ON f.starttime = t.starttime
GROUP BY year, week
