-- Couriers whose registry entries give different registration dates.
SELECT runner_id, count(*) AS n_rows, count(DISTINCT registration_date) AS n_dates,
       min(registration_date) AS first_date, max(registration_date) AS last_date
FROM (SELECT runner_id, registration_date FROM runners
      UNION ALL SELECT runner_id, registration_date FROM runner_areas)
WHERE runner_id IS NOT NULL
GROUP BY runner_id
HAVING count(DISTINCT registration_date) > 1
