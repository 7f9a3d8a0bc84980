SELECT franchisee_id, month_start, designer, count(*) AS appointments,
       (rank() OVER (PARTITION BY franchisee_id, month_start ORDER BY count(*) DESC))::INT
           AS standing
FROM (SELECT *, date_trunc('month', start_day)::DATE AS month_start FROM design_appointments)
JOIN active_designers USING (siteuser_id)
WHERE start_day IS NOT NULL
GROUP BY franchisee_id, month_start, designer
QUALIFY standing <= 3
