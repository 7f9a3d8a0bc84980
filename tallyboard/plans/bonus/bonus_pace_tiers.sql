SELECT kpi AS metric, ytd_value, pace, bonus_tier AS tier,
       CASE bonus_tier WHEN 'beating' THEN 115 WHEN 'ontrack' THEN 100 WHEN 'behind' THEN 85
            WHEN 'offtrack' THEN 0 END AS payout_pct
FROM network_scorecards
WHERE as_of = DATE '2026-05-21'
  AND kpi IN ('system_sales', 'refacing_revenue', 'claim_pct', 'tat_days')
