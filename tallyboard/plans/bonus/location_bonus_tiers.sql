WITH to_date AS (
    SELECT franchisee_id, kpi, ytd_reading FROM kpi_readings WHERE as_of = DATE '2026-05-21'
    UNION ALL
    SELECT franchisee_id, 'tat_days', avg(ship_day - order_day)
    FROM sheet_orders
    WHERE ship_day >= order_day AND ship_day BETWEEN DATE '2026-01-01' AND DATE '2026-05-21'
    GROUP BY franchisee_id
), metrics AS (
    SELECT franchisee_id, kpi AS metric, coalesce(ytd_reading, when_empty) AS ytd_value
    FROM reportable_locations
    JOIN kpi_definitions ON target_value IS NOT NULL
    LEFT JOIN to_date USING (franchisee_id, kpi)
), targets AS (
    SELECT *, least(period_end, DATE '2026-05-21') - period_start + 1 AS elapsed
    FROM location_targets WHERE period_start = DATE '2026-01-01'
)
SELECT franchisee_id, metric, ytd_value,
       CASE WHEN NOT cumulative THEN ytd_value
            WHEN elapsed > 0 THEN ytd_value / elapsed * (period_end - period_start + 1) END AS pace,
       CASE WHEN id IS NULL THEN 'no_target'
            WHEN pace IS NULL THEN 'pending'
            WHEN if(lower_is_better, pace <= max115, pace >= max115) THEN 'beating'
            WHEN if(lower_is_better, pace <= target_value, pace >= target_value) THEN 'ontrack'
            WHEN if(lower_is_better, pace <= min85, pace >= min85) THEN 'behind'
            ELSE 'offtrack' END AS tier,
       CASE tier WHEN 'beating' THEN 115 WHEN 'ontrack' THEN 100 WHEN 'behind' THEN 85
            WHEN 'offtrack' THEN 0 END AS payout_pct
FROM metrics
LEFT JOIN targets USING (franchisee_id, metric)
