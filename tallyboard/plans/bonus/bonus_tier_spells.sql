WITH target_days AS (
    SELECT *, unnest(generate_series(period_start, least(period_end, DATE '2026-05-21'),
                                     INTERVAL 1 DAY))::DATE AS as_of
    FROM kpi_target
    JOIN reportable_locations USING (franchisee_id)
    WHERE metric = 'system_sales'
), tiers AS (
    SELECT t.id, t.franchisee_id, period_start, as_of,
           coalesce(sum(amount), 0)::DOUBLE / (as_of - period_start + 1)
               * (period_end - period_start + 1) AS pace,
           CASE WHEN pace >= max115 THEN 'beating' WHEN pace >= target_value THEN 'ontrack'
                WHEN pace >= min85 THEN 'behind' ELSE 'offtrack' END AS tier
    FROM target_days t
    LEFT JOIN sales s
      ON s.franchisee_id = t.franchisee_id AND sale_date BETWEEN period_start AND as_of
    GROUP BY t.id, t.franchisee_id, period_start, period_end, as_of, max115, target_value, min85
)
SELECT franchisee_id, period_start, min(as_of) AS first_day, max(as_of) AS last_day,
       count(*)::INT AS spell_days, tier
FROM (SELECT *, as_of - (row_number() OVER (PARTITION BY id, tier ORDER BY as_of))::INT AS run
      FROM tiers)
GROUP BY id, franchisee_id, period_start, tier, run
