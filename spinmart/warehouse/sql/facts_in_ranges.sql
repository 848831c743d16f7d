-- The facts of four time ranges, without their surrogate ids.
SELECT range_name, facts.*
FROM (
    VALUES ('evening', '2020-12-31 18:00', '2021-01-01 02:00'), ('week', '2020-12-28', '2021-01-04'),
           ('month', '2020-11-01', '2020-12-01'), ('early', '-infinity', '2020-10-06')
) AS ranges(range_name, first, beyond)
JOIN {{fact_rows}} facts ON starttime >= first::TIMESTAMP AND starttime < beyond::TIMESTAMP
