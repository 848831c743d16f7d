-- The three most played artists of each location.
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artistid))::INTEGER AS place,
       artistid, plays, plays / sum(plays) OVER (PARTITION BY location) AS share,
       share / (sum(plays) OVER (PARTITION BY artistid) / sum(plays) OVER ()) AS lift
FROM (
    SELECT location, artistid, count(*) AS plays
    FROM {{fact_rows}}
    WHERE location IS NOT NULL AND artistid IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
