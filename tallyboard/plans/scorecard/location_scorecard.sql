SELECT franchisee_id, kpi,
       coalesce(current_reading, when_empty) AS current_value,
       coalesce(prior_reading, when_empty) AS prior_value,
       100 * (current_value - prior_value) / nullif(prior_value, 0) AS change_pct
FROM reportable_locations
JOIN kpi_definitions ON kpi <> 'tat_days'
LEFT JOIN (SELECT * FROM kpi_readings WHERE as_of = DATE '2026-05-21') USING (franchisee_id, kpi)
