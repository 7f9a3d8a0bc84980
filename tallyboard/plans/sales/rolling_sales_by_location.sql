WITH grid AS (
    SELECT franchisee_id, as_of
    FROM reportable_locations,
         (FROM calendar_days WHERE as_of BETWEEN '2025-01-01' AND '2026-05-21')
), totals AS (
    SELECT g.franchisee_id, as_of,
           coalesce(sum(amount) FILTER (sale_date >= as_of - 30), 0)::DECIMAL(28, 2)
               AS current_total,
           coalesce(sum(amount) FILTER (sale_date <= as_of - 30), 0)::DECIMAL(28, 2) AS prior_total
    FROM grid g
    LEFT JOIN sales s
        ON s.franchisee_id = g.franchisee_id AND sale_date BETWEEN as_of - 60 AND as_of
    GROUP BY ALL
)
SELECT *, 100 * (current_total - prior_total)::DOUBLE / nullif(prior_total, 0)::DOUBLE AS change_pct
FROM totals
