SELECT DATE '2026-04-01' AS start_date, DATE '2026-04-30' AS end_date, kpi, kpi_value
FROM (
    FROM (SELECT coalesce(sum(amount), 0)::DOUBLE AS system_sales
          FROM sales WHERE sale_date BETWEEN '2026-04-01' AND '2026-04-30'),
         (SELECT count(*)::DOUBLE AS appointments
          FROM design_appointments WHERE start_day BETWEEN '2026-04-01' AND '2026-04-30'),
         (SELECT coalesce(sum(strict_value), 0) AS refacing_revenue,
                 count(*)::DOUBLE AS refacing_jobs
          FROM refacing_rows WHERE sold_day BETWEEN '2026-04-01' AND '2026-04-30' AND NOT trailer),
         (SELECT median(lead_days::DOUBLE) AS median_days,
                 100 * avg(flagged::INT) AS under_10_weeks_pct
          FROM usable_lead_times WHERE install_date BETWEEN '2026-04-01' AND '2026-04-30'),
         (SELECT 100 * sum(claimed) / nullif(sum(items), 0) AS claim_pct
          FROM sheet_orders WHERE order_day BETWEEN '2026-04-01' AND '2026-04-30'),
         (SELECT CASE WHEN sum(pounds) > 0 THEN sum(cost) / sum(pounds) END AS cost_per_lb,
                 100 * avg(on_pallet::INT) AS pallet_pct,
                 CASE WHEN sum(cost) > 0 THEN 100 * sum(other_amount) / sum(cost) END
                     AS surcharge_pct
          FROM shipment_lines WHERE ship_day BETWEEN '2026-04-01' AND '2026-04-30')
) UNPIVOT INCLUDE NULLS (kpi_value FOR kpi IN (
    system_sales, appointments, refacing_revenue, refacing_jobs, median_days, under_10_weeks_pct,
    claim_pct, cost_per_lb, pallet_pct, surcharge_pct))
