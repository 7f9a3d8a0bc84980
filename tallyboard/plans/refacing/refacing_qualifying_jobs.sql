SELECT job_id, franchisee_id, doors, drawers, coalesce(order_total, 0) AS order_total
FROM job
JOIN reportable_locations USING (franchisee_id)
JOIN fronts_per_job ON job_id = id
WHERE active = 'y' AND current_status_id <> 19 AND doors + drawers >= 5
