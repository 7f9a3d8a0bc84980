WITH weekly AS (
    SELECT l.franchisee_id, as_of AS week_start,
           (SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM sales s
            WHERE s.franchisee_id = l.franchisee_id AND sale_date BETWEEN as_of AND as_of + 6
           ) AS sales_total,
           (SELECT count(*) FROM design_appointments a
            WHERE a.franchisee_id = l.franchisee_id AND start_day BETWEEN as_of AND as_of + 6
           ) AS appointments
    FROM reportable_locations l,
         (FROM calendar_days WHERE as_of <= '2026-05-13' AND dayname(as_of) = 'Wednesday')
)
SELECT *,
       100 * (sales_total - lag(sales_total) OVER w)::DOUBLE
           / nullif(lag(sales_total) OVER w, 0)::DOUBLE AS sales_change_pct,
       100 * (appointments - lag(appointments) OVER w) / nullif(lag(appointments) OVER w, 0)
           AS appointments_change_pct,
       (sales_total + lag(sales_total) OVER w + lag(sales_total, 2) OVER w
           + lag(sales_total, 3) OVER w)::DOUBLE / 4 AS sales_mean_4w
FROM weekly
WINDOW w AS (PARTITION BY franchisee_id ORDER BY week_start)
