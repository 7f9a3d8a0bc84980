SELECT job_id, franchisee_id, sale_date AS deposit_date, install_date,
       (install_date - sale_date)::INT AS days_deposit_to_install,
       CASE WHEN install_date < sale_date + 70 THEN 'Y' ELSE 'N' END AS under_10_weeks
FROM sales
JOIN lead_time_feed USING (job_id)
WHERE install_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY install_date) = 1
