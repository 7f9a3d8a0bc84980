SELECT date_trunc('month', install_date)::DATE AS month_start, count(*) AS installs,
       median(lead_days::DOUBLE) AS median_days,
       100 * count(*) FILTER (flagged) / count(*) AS under_10_weeks_pct
FROM usable_lead_times
WHERE install_date IS NOT NULL
GROUP BY ALL
