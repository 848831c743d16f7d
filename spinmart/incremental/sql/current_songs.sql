-- Each song's row after the second delivery has replaced those of the first.
WITH winners AS (
    SELECT DISTINCT ON (load_no, song_id) *, (title, artist_id, year, duration) AS content
    FROM (SELECT *, 1 AS load_no FROM song_stg UNION ALL SELECT *, 2 FROM song_delta)
    WHERE song_id IS NOT NULL
    ORDER BY year DESC, duration DESC, title DESC, artist_id DESC
)
SELECT song_id AS songid, title, artist_id AS artistid, year, duration,
       CASE WHEN first(load_no) OVER versions = 2 THEN 'inserted'
            WHEN first(content) OVER versions IS DISTINCT FROM content THEN 'changed'
            ELSE 'kept' END AS outcome
FROM winners
WINDOW versions AS (PARTITION BY song_id ORDER BY load_no)
QUALIFY lead(load_no) OVER versions IS NULL
