-- Couriers per 7-day period from 2021-01-01.
WITH reg AS (SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id)
SELECT CAST(floor(date_diff('day', DATE '2021-01-01', registration_date) / 7) + 1 AS INTEGER) AS period,
       CAST(count(*) AS BIGINT) AS n
FROM reg
GROUP BY 1
