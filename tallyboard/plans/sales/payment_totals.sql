SELECT franchisee_id, date_trunc('month', p.date_added)::DATE AS month_start,
       count(*) FILTER (include_flag = 'y') AS payments,
       count(DISTINCT job_id) FILTER (include_flag = 'y') AS paying_jobs,
       coalesce(sum(amount) FILTER (include_flag = 'y'), 0)::DECIMAL(28, 2) AS included_total,
       coalesce(sum(amount) FILTER (include_flag IS DISTINCT FROM 'y'), 0)::DECIMAL(28, 2)
           AS excluded_total
FROM customer_payment p
JOIN job j ON j.id = p.job_id
JOIN reportable_locations USING (franchisee_id)
WHERE p.active = 'y' AND p.date_added IS NOT NULL AND j.active = 'y' AND current_status_id <> 19
GROUP BY ALL
