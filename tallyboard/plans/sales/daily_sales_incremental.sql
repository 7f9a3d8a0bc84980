SELECT franchisee_id, sale_date, count(*) AS jobs, sum(amount)::DECIMAL(28, 2) AS sales_total
FROM sales
GROUP BY ALL
