-- The staged texts of more than 256 bytes, and their longest beginnings that fit.
SELECT table_name, column_name, value AS full_text, strlen(value)::INTEGER AS byte_length,
       length(value)::INTEGER AS code_points, count(*) AS row_count,
       left(value, list_max([n FOR n IN range(257) IF strlen(left(value, n)) <= 256])) AS fitted_text
FROM {{staging_cells}}
WHERE is_text AND strlen(value) > 256
GROUP BY table_name, column_name, value
