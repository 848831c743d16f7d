-- The rows of the fact table, without their surrogate ids.
SELECT * FROM {{matched_plays}} WHERE starttime IS NOT NULL AND userid IS NOT NULL
