-- Couriers per ISO week number, years merged.
WITH reg AS (SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id)
SELECT CAST(weekofyear(registration_date) AS INTEGER) AS week_number, CAST(count(*) AS BIGINT) AS n FROM reg GROUP BY 1
