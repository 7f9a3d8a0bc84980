SELECT franchisee_id, metric, tier,
       CASE tier WHEN 'offtrack' THEN 'behind' WHEN 'behind' THEN 'ontrack' ELSE 'beating' END
           AS next_tier,
       CASE tier WHEN 'offtrack' THEN min85 WHEN 'behind' THEN target_value ELSE max115 END
           - ytd_value AS still_needed,
       greatest(period_end - DATE '2026-05-21', 0)::INT AS days_left,
       pace / (period_end - period_start + 1) AS daily_rate,
       still_needed / nullif(days_left, 0) AS needed_daily_rate
FROM location_bonus_tiers
JOIN location_targets USING (franchisee_id, metric)
WHERE period_start = DATE '2026-01-01' AND metric IN ('system_sales', 'refacing_revenue')
  AND cumulative AND NOT lower_is_better AND tier IN ('offtrack', 'behind', 'ontrack')
