SELECT window_name, count(id) AS appointments
FROM todays_windows
LEFT JOIN design_appointments ON start_day BETWEEN start_date AND end_date
WHERE window_name IN ('next7', 'prev7')
GROUP BY ALL
