WITH calendar AS (FROM calendar_days WHERE as_of BETWEEN '2025-01-01' AND '2026-05-21'),
seen AS (
    SELECT as_of, s.job_id, s.amount, sale_date,
           min(p.date_added::DATE) FILTER (entered_at::DATE <= as_of) AS known_date
    FROM calendar
    JOIN sales s ON sale_date <= as_of
    JOIN counting_payments p USING (job_id)
    GROUP BY ALL
), totals AS (
    SELECT as_of,
           count(*) FILTER (known_date BETWEEN as_of - 30 AND as_of) AS known_jobs,
           coalesce(sum(amount) FILTER (known_date BETWEEN as_of - 30 AND as_of), 0)::DECIMAL(28, 2)
               AS known_total,
           count(*) FILTER (sale_date >= as_of - 30) AS final_jobs,
           coalesce(sum(amount) FILTER (sale_date >= as_of - 30), 0)::DECIMAL(28, 2) AS final_total
    FROM calendar
    LEFT JOIN seen USING (as_of)
    GROUP BY ALL
)
SELECT *, (final_total - known_total)::DECIMAL(28, 2) AS restated FROM totals
