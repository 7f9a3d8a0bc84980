WITH margins AS (
    SELECT franchisee_id, ytd_margin_pct AS margin
    FROM monthly_ebitda_margin
    WHERE month_start BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY franchisee_id ORDER BY month_start DESC) = 1
), payouts AS (
    SELECT franchisee_id, metric, payout_pct AS payout, NULL::DOUBLE AS margin
    FROM location_bonus_tiers
    UNION ALL
    SELECT NULL, metric, payout_pct, NULL FROM bonus_pace_tiers WHERE metric <> 'tat_days'
    UNION ALL
    SELECT NULL, 'tat_days',
           CASE WHEN mean_days <= 12 THEN 115 WHEN mean_days <= 18 THEN 100
                WHEN mean_days <= 25 THEN 85 WHEN mean_days > 25 THEN 0 END, NULL
    FROM order_to_ship_turnaround WHERE window_name = 'ytd'
    UNION ALL
    SELECT franchisee_id, 'ebitda_margin',
           CASE WHEN margin >= 15 THEN 115 WHEN margin >= 10 THEN 100
                WHEN margin >= 5 THEN 85 WHEN margin < 5 THEN 0 END, margin
    FROM margins
), weights AS (
    SELECT * FROM bonus_weight WHERE period_start = DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY id DESC) = 1
)
SELECT franchisee_id, max(margin) AS ebitda_margin_pct,
       coalesce(sum(weight_pct * payout / 100) FILTER (bucket = 'overall'), 0) AS overall_pct,
       coalesce(sum(weight_pct * payout / 100) FILTER (bucket = 'operations'), 0) AS operations_pct,
       coalesce(sum(weight_pct * payout / 100), 0) AS payout_pct,
       coalesce(sum(weight_pct) FILTER (payout IS NOT NULL), 0) AS scored_weight_pct
FROM payouts
LEFT JOIN weights USING (metric)
GROUP BY franchisee_id
