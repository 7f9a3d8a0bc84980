SELECT franchisee_id, count(*) AS jobs, sum(amount)::DECIMAL(28, 2) AS sales_total,
       DATE '2026-05-21' AS changed_on
FROM sales
WHERE sale_date BETWEEN DATE '2026-04-21' AND DATE '2026-05-21'
GROUP BY franchisee_id
