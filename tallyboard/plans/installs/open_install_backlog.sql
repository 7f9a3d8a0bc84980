SELECT franchisee_id, count(*) AS open_jobs, sum(amount)::DECIMAL(28, 2) AS open_value,
       median((DATE '2026-05-21' - sale_date)::DOUBLE) AS median_age,
       count(*) FILTER (DATE '2026-05-21' - sale_date >= 70) AS overdue_jobs
FROM sales s
WHERE sale_date <= DATE '2026-05-21'
  AND NOT EXISTS (SELECT 1 FROM lead_time_feed f
                  WHERE f.job_id = s.job_id AND install_date <= DATE '2026-05-21')
GROUP BY ALL
