WITH by_deposit AS (
    SELECT franchisee_id, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS jobs,
           sum(amount) AS total
    FROM sales GROUP BY ALL
), by_sale AS (
    SELECT franchisee_id, date_trunc('month', sold_day)::DATE AS month_start, count(*) AS jobs,
           sum(amount) AS total
    FROM sales WHERE sold_day IS NOT NULL GROUP BY ALL
)
SELECT franchisee_id, month_start,
       coalesce(d.jobs, 0) AS deposit_jobs, coalesce(d.total, 0)::DECIMAL(28, 2) AS deposit_total,
       coalesce(s.jobs, 0) AS sold_jobs, coalesce(s.total, 0)::DECIMAL(28, 2) AS sold_total,
       (deposit_total - sold_total)::DECIMAL(28, 2) AS difference
FROM by_deposit d
FULL JOIN by_sale s USING (franchisee_id, month_start)
