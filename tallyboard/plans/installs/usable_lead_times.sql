SELECT r.*, j.franchisee_id
FROM lead_time_rows r
LEFT JOIN job j ON j.id = r.job_id
WHERE quality = 'usable'
