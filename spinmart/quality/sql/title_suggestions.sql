-- The nearest title of the same artist for each played track that the catalog lacks.
-- levenshtein counts bytes, so each pair is first rewritten with one ASCII byte per code point.
WITH pairs AS (
    SELECT song, artist, plays, title, string_split(song || title, '') AS letters,
           [c FOR c, i IN letters IF list_position(letters, c) = i] AS alphabet,
           array_to_string(alphabet, '') AS wide,
           array_to_string([chr(n::INTEGER) FOR n IN range(1, len(alphabet) + 1)], '') AS narrow
    FROM {{mismatched_tracks}}
    JOIN song_stg ON artist_name = artist AND abs(length(title) - length(song)) <= 2
    WHERE catalog_rows = 0
)
SELECT song, artist, plays, title AS suggested_title,
       levenshtein(translate(song, wide, narrow), translate(title, wide, narrow))::INTEGER AS distance
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY distance, title) = 1
