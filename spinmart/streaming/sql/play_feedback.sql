-- Each reaction with every play of its session that was running just then.
SELECT userid, sessionid, p.song, p.artist, p.ts AS play_ts, r.page AS reaction, r.ts AS reaction_ts
FROM event_stg p
JOIN event_stg r USING (userid, sessionid)
WHERE p.page = 'NextSong' AND p.ts > 0 AND p.length > 0 AND p.length <= 86400
  AND r.page IN ('Like', 'Dislike', 'AddToPlaylist')
  AND r.ts >= p.ts AND r.ts::HUGEINT - p.ts < ceil(p.length) * 1000
