SELECT l.franchisee_id, month_start::DATE AS month_start, display_name, count(job_id) AS jobs,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS sales_total
FROM (SELECT *, unnest(generate_series(DATE '2025-01-01', DATE '2026-05-01', INTERVAL 1 MONTH))
                AS month_start
      FROM reportable_locations) l
LEFT JOIN sales s
  ON s.franchisee_id = l.franchisee_id AND date_trunc('month', sale_date) = month_start
GROUP BY ALL
