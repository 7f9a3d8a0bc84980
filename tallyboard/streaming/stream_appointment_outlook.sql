SELECT franchisee_id, start_day - back::INT AS window_start, count(*) AS appointments
FROM design_appointments, range(7) offsets(back)
WHERE start_day IS NOT NULL
GROUP BY ALL
