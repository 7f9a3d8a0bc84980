SELECT window_name, count(lead_days) AS installs, median(lead_days::DOUBLE) AS median_days,
       100 * count(*) FILTER (flagged) / nullif(count(lead_days), 0) AS under_10_weeks_pct
FROM todays_windows
LEFT JOIN usable_lead_times ON install_date BETWEEN start_date AND end_date
WHERE window_name IN ('r30_current', 'r30_prior')
GROUP BY ALL
