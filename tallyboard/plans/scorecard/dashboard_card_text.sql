WITH cards AS (
    SELECT *, current_value AS v, try_cast(ceil(current_value) AS BIGINT) AS whole_days
    FROM daily_kpi_refresh
)
SELECT kpi,
       CASE WHEN v IS NULL THEN '—'
            WHEN kpi = 'refacing_revenue' AND v >= 1e6 THEN printf('$%.2fM', v / 1e6)
            WHEN kpi = 'refacing_revenue' AND v >= 1e3 THEN printf('$%.0fK', round_even(v / 1e3, 0))
            WHEN kpi IN ('system_sales', 'refacing_revenue')
            THEN format('${:,}', round_even(v, 0)::BIGINT)
            WHEN kpi = 'cost_per_lb' THEN format('${:,.2f}', v)
            WHEN kpi IN ('appointments', 'refacing_jobs') THEN v::BIGINT::VARCHAR
            WHEN kpi = 'claim_pct' THEN printf('%.2f%%', v)
            WHEN kpi <> 'median_days' THEN printf('%.1f%%', v)
            WHEN whole_days < 7 THEN whole_days || 'd'
            WHEN whole_days % 7 = 0 THEN whole_days // 7 || 'w'
            ELSE whole_days // 7 || 'w ' || whole_days % 7 || 'd' END AS value_text,
       CASE WHEN kpi = 'tat_days' THEN NULL
            WHEN change_state = 'insufficient' THEN 'not enough data yet'
            WHEN change_state = 'no_prior' THEN 'no prior data'
            WHEN change_pct >= 0 THEN printf('▲ +%.1f%%', abs(change_pct))
            ELSE printf('▼ %.1f%%', change_pct) END AS change_text,
       CASE bonus_tier WHEN 'beating' THEN 'Beating' WHEN 'ontrack' THEN 'On Track'
            WHEN 'behind' THEN 'Behind' WHEN 'offtrack' THEN 'Off Track'
            WHEN 'pending' THEN 'No data yet' END AS tier_text,
       CASE WHEN kpi IN ('cost_per_lb', 'pallet_pct', 'surcharge_pct') THEN coalesce(
           (SELECT 'Ships ' || strftime(first_ship, '%-m/%-d')
               || '–' || strftime(last_ship, '%-m/%-d')
            FROM shipping_summary WHERE window_name = 'r14_current'), '—') END AS ship_span
FROM cards
