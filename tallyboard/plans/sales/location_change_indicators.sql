SELECT franchisee_id, current_total, prior_total, change_pct,
       CASE WHEN change_pct >= 0 THEN 'up' WHEN change_pct < 0 THEN 'down' END AS direction,
       CASE WHEN prior_total = 0 THEN NULL
            WHEN 100 * abs(current_total - prior_total) < 3 * abs(prior_total) THEN 'light'
            WHEN 100 * abs(current_total - prior_total) < 10 * abs(prior_total) THEN 'med'
            ELSE 'deep' END AS strength,
       100 * (current_total - prior_total)::DOUBLE / nullif(sum(prior_total) OVER (), 0)::DOUBLE
           AS network_points
FROM rolling_sales_by_location
WHERE as_of = DATE '2026-05-21'
