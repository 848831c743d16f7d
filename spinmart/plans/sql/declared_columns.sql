-- The columns of the seven tables, which are empty after a reset.
SELECT table_name, ordinal::INTEGER AS ordinal, split_part(trim(definition), ' ', 1) AS column_name,
       coalesce(nullif(split_part(trim(definition), ' ', 2), ''), 'string') AS data_type,
       0::BIGINT AS row_count
FROM (
    VALUES ('event_stg', 'artist, auth, firstname, gender, iteminsession int, lastname, '
                || 'length double, level, location, method, page, registration bigint, '
                || 'sessionid bigint, song, status int, ts bigint, useragent, userid bigint'),
           ('song_stg', 'song_id, title, duration double, year int, artist_id, artist_name, '
                || 'artist_latitude float, artist_longitude float, artist_location, num_songs int'),
           ('songplays', 'songplayid bigint, starttime timestamp_ntz, userid bigint, level, '
                || 'songid, artistid, sessionid bigint, location, useragent'),
           ('users', 'userid bigint, firstname, lastname, gender, level'),
           ('songs', 'songid, title, artistid, year int, duration double'),
           ('artists', 'artistid, name, location, latitude float, longitude float'),
           ('time', 'starttime timestamp_ntz, hour smallint, day smallint, week smallint, '
                || 'month smallint, year smallint, weekday smallint')
) AS declared(table_name, definitions),
unnest(string_split(definitions, ',')) WITH ORDINALITY AS listed(definition, ordinal)
