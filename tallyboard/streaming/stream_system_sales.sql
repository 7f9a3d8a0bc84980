SELECT franchisee_id,
       coalesce(sum(amount) FILTER (sale_date >= DATE '2026-04-21'), 0)::DECIMAL(28, 2)
           AS current_total,
       coalesce(sum(amount) FILTER (sale_date BETWEEN DATE '2026-03-22' AND DATE '2026-04-21'), 0
       )::DECIMAL(28, 2) AS prior_total,
       sum(amount)::DECIMAL(28, 2) AS ytd_total
FROM sales
WHERE sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-05-21'
GROUP BY ALL
