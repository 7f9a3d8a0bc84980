SELECT window_name, coalesce(sum(strict_value), 0) AS refacing_revenue,
       count(sold_day) AS refacing_jobs
FROM todays_windows
LEFT JOIN refacing_rows ON sold_day BETWEEN start_date AND end_date AND NOT trailer
WHERE window_name IN ('r7_current', 'r7_prior', 'ytd')
GROUP BY ALL
