-- Each fact with every combination of its dimension rows.
SELECT f.starttime, f.userid, f.songid, f.artistid, f.level AS play_level, firstname, lastname,
       gender, u.level AS user_level, title, s.year AS release_year, a.name AS artist_name,
       a.location AS artist_location, hour, weekday
FROM {{fact_rows}} f
LEFT JOIN {{user_rows}} u ON u.userid = f.userid
LEFT JOIN {{song_rows}} s ON s.songid = f.songid
LEFT JOIN {{artist_rows}} a ON a.artistid = f.artistid
LEFT JOIN {{time_rows}} t ON t.starttime = f.starttime
