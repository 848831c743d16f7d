-- Rows, nulls, different values and text bytes of every column of the star.
WITH star_rows AS (
    SELECT table_name, content::JSON AS content, row_number() OVER () AS id FROM {{warehouse_rows}}
),
cells AS (
    SELECT table_name, column_name, data_type, id,
           if(column_name = 'songplayid', id::VARCHAR, content ->> column_name) AS text,
           if(data_type <> 'string' AND text = '-0.0', '0.0', text) AS value
    FROM {{declared_columns}}
    LEFT JOIN star_rows USING (table_name)
    WHERE table_name NOT IN ('event_stg', 'song_stg')
)
SELECT table_name, column_name, count(id) AS row_count, count(id) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(data_type = 'string', coalesce(sum(strlen(value)), 0), NULL)::BIGINT AS text_bytes
FROM cells
GROUP BY table_name, column_name, data_type
