SELECT job_id, sale_date, amount AS order_total
FROM sales
WHERE sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-05-21'
