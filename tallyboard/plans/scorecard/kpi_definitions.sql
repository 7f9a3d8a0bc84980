SELECT * FROM (VALUES
    ('system_sales', 0, false, 5500000, 6500000, 8000000),
    ('appointments', 0, false, NULL, NULL, NULL),
    ('refacing_revenue', 0, false, 700000, 900000, 1100000),
    ('refacing_jobs', 0, false, NULL, NULL, NULL),
    ('median_days', NULL, true, NULL, NULL, NULL),
    ('under_10_weeks_pct', NULL, false, NULL, NULL, NULL),
    ('claim_pct', NULL, true, 5, 4, 3),
    ('cost_per_lb', NULL, true, NULL, NULL, NULL),
    ('pallet_pct', NULL, false, NULL, NULL, NULL),
    ('surcharge_pct', NULL, true, NULL, NULL, NULL),
    ('tat_days', NULL, true, 25, 18, 12)
) listed(kpi, when_empty, lower_is_better, min85, target_value, max115)
