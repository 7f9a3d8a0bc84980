SELECT CASE WHEN f.id IS NULL THEN 'no_location'
            WHEN f.active IS DISTINCT FROM 'y' THEN 'location_inactive'
            WHEN exclude_from_reports IS DISTINCT FROM 'n' THEN 'location_excluded'
            WHEN f.id = 1 THEN 'internal'
            WHEN display_name IS NULL OR regexp_matches(display_name, 'Test|Training')
            THEN 'test_site'
            WHEN j.active IS DISTINCT FROM 'y' THEN 'job_inactive'
            WHEN coalesce(current_status_id, 19) = 19 THEN 'deleted'
            WHEN coalesce(job_type_id, 0) <> 1 THEN 'not_new'
            WHEN p.job_id IS NULL THEN 'no_deposit'
            ELSE 'counted' END AS outcome,
       count(*) AS jobs, coalesce(sum(order_total), 0)::DECIMAL(28, 2) AS order_value
FROM job j
LEFT JOIN franchisee f ON f.id = j.franchisee_id
LEFT JOIN (SELECT DISTINCT job_id FROM counting_payments) p ON p.job_id = j.id
GROUP BY ALL
