SELECT window_name, start_date, end_date, count(*) AS shipments, sum(cost) AS total_cost,
       sum(pounds) AS total_weight,
       CASE WHEN total_weight > 0 THEN total_cost / total_weight END AS cost_per_lb,
       100 * count(*) FILTER (on_pallet) / count(*) AS pallet_pct,
       CASE WHEN total_cost > 0 THEN 100 * sum(other_amount) / total_cost END AS surcharge_pct,
       min(ship_day) AS first_ship, max(ship_day) AS last_ship
FROM kpi_window_calendar
JOIN shipment_lines ON ship_day BETWEEN start_date AND end_date
WHERE as_of = DATE '2026-05-21' AND window_name IN ('r14_current', 'r14_prior')
GROUP BY window_name, start_date, end_date
