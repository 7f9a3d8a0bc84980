SELECT j.id AS job_id, j.date_added::DATE AS sold_date, count(p.id) AS payments,
       min(p.date_added) AS deposit_at, count(p.id) = 0 AS overdue
FROM job j
LEFT JOIN counting_payments p
  ON p.job_id = j.id AND p.date_added::DATE BETWEEN j.date_added::DATE AND j.date_added::DATE + 14
WHERE j.active = 'y' AND current_status_id <> 19 AND job_type_id = 1
  AND j.date_added < DATE '2026-05-07'
GROUP BY ALL
