SELECT window_name, count(ship_day) AS shipped_orders, avg(ship_day - order_day) AS mean_days,
       median((ship_day - order_day)::DOUBLE) AS median_days,
       CASE WHEN mean_days IS NULL THEN 'pending' WHEN mean_days <= 12 THEN 'beating'
            WHEN mean_days <= 18 THEN 'ontrack' WHEN mean_days <= 25 THEN 'behind'
            ELSE 'offtrack' END AS tier
FROM todays_windows
LEFT JOIN sheet_orders ON ship_day BETWEEN start_date AND end_date AND ship_day >= order_day
WHERE window_name IN ('r30_current', 'r30_prior', 'ytd')
GROUP BY window_name
