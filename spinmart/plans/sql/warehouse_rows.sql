-- Every row of a warehouse filled once from staging: its table, its text and its subject.
SELECT 'event_stg' AS table_name, to_json(r)::VARCHAR AS content, userid::VARCHAR AS subject
FROM event_stg r
UNION ALL SELECT 'song_stg', to_json(r)::VARCHAR, song_id FROM song_stg r
UNION ALL SELECT 'songplays', to_json(r)::VARCHAR, userid::VARCHAR FROM {{fact_rows}} r
UNION ALL SELECT 'users', to_json(r)::VARCHAR, userid::VARCHAR FROM {{user_rows}} r
UNION ALL SELECT 'songs', to_json(r)::VARCHAR, songid FROM {{song_rows}} r
UNION ALL SELECT 'artists', to_json(r)::VARCHAR, artistid FROM {{artist_rows}} r
UNION ALL SELECT 'time', to_json(r)::VARCHAR, starttime::VARCHAR FROM {{time_rows}} r
