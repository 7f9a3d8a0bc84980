SELECT week_start, designer, count(*) AS appointments,
       (rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC))::INT AS standing
FROM (SELECT *, date_trunc('week', start_day)::DATE AS week_start FROM design_appointments)
JOIN active_designers USING (siteuser_id)
WHERE start_day IS NOT NULL
GROUP BY week_start, designer
QUALIFY standing <= 3
