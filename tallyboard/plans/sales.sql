SELECT j.id AS job_id, j.franchisee_id, j.customer_id, j.date_added::DATE AS sold_day,
       coalesce(j.order_total, 0) AS amount, min(p.date_added)::DATE AS sale_date
FROM job j
JOIN reportable_locations USING (franchisee_id)
JOIN counting_payments p ON p.job_id = j.id
WHERE j.active = 'y' AND j.current_status_id <> 19 AND j.job_type_id = 1
GROUP BY ALL
