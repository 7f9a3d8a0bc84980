WITH judged AS (
    SELECT franchisee_id, date_trunc('month', start_day)::DATE AS month_start,
           EXISTS (SELECT 1 FROM sales s
                   WHERE s.customer_id = a.customer_id AND s.franchisee_id = a.franchisee_id
                     AND sale_date BETWEEN start_day AND start_day + 30) AS sold
    FROM design_appointments a
    WHERE customer_id IS NOT NULL AND start_day <= DATE '2026-04-21'
)
SELECT franchisee_id, month_start, count(*) AS appointments, count(*) FILTER (sold) AS converted,
       100 * count(*) FILTER (sold) / count(*) AS conversion_pct
FROM judged
GROUP BY ALL
