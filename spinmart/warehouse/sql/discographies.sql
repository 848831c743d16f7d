-- Each artist's songs and the span of their known release years.
SELECT artistid, count(*) AS song_rows, count(DISTINCT songid) AS songs,
       min(year) FILTER (year > 0) AS first_year, max(year) FILTER (year > 0) AS last_year
FROM {{song_rows}}
WHERE artistid IS NOT NULL
GROUP BY artistid
