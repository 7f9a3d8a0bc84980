WITH to_date AS (
    SELECT as_of, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS ytd_total
    FROM (FROM calendar_days WHERE as_of BETWEEN '2025-06-24' AND '2026-01-31')
    LEFT JOIN sales ON sale_date BETWEEN DATE '2025-07-01' AND as_of
    GROUP BY ALL
)
SELECT *, least(greatest(as_of - DATE '2025-06-30', 0), 184)::INT AS elapsed_days,
       ytd_total::DOUBLE / nullif(elapsed_days, 0) * 184 AS pace,
       CASE WHEN pace >= 8000000 THEN 'beating' WHEN pace >= 6500000 THEN 'ontrack'
            WHEN pace >= 5500000 THEN 'behind' WHEN pace IS NOT NULL THEN 'offtrack' END AS tier
FROM to_date
