-- The users dimension.
SELECT DISTINCT userid, firstname, lastname, gender, level FROM event_stg WHERE userid IS NOT NULL
