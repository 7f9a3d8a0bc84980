SELECT window_name, start_date, end_date, count(job_id) AS jobs,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS sales_total
FROM todays_windows
LEFT JOIN sales ON sale_date BETWEEN start_date AND end_date
WHERE window_name IN ('r30_current', 'r30_prior', 'ytd')
GROUP BY ALL
