SELECT as_of, kpi,
       coalesce(current_reading, when_empty) AS current_value,
       coalesce(prior_reading, when_empty) AS prior_value,
       100 * (current_value - prior_value) / nullif(prior_value, 0) AS change_pct,
       CASE WHEN kpi = 'claim_pct' AND enough_items IS NOT TRUE THEN 'insufficient'
            WHEN change_pct IS NULL THEN 'no_prior'
            WHEN lower_is_better AND change_pct < 0 OR NOT lower_is_better AND change_pct >= 0
            THEN 'improving' ELSE 'worsening' END AS change_state,
       CASE WHEN change_state IN ('insufficient', 'no_prior') THEN NULL
            WHEN abs(change_pct) < 3 THEN 'light' WHEN abs(change_pct) < 10 THEN 'med'
            ELSE 'deep' END AS strength,
       coalesce(ytd_reading, when_empty) AS ytd_value,
       CASE WHEN lower_is_better THEN ytd_value ELSE ytd_value / dayofyear(as_of) * 181 END AS pace,
       CASE WHEN kpi = 'tat_days' THEN 'pending'
            WHEN pace IS NULL OR target_value IS NULL THEN NULL
            WHEN if(lower_is_better, pace <= max115, pace >= max115) THEN 'beating'
            WHEN if(lower_is_better, pace <= target_value, pace >= target_value) THEN 'ontrack'
            WHEN if(lower_is_better, pace <= min85, pace >= min85) THEN 'behind'
            ELSE 'offtrack' END AS bonus_tier
FROM (SELECT DISTINCT as_of, k.* FROM reporting_windows JOIN kpi_definitions k ON true)
LEFT JOIN (SELECT * FROM kpi_readings WHERE network) USING (as_of, kpi)
WHERE as_of <= DATE '2026-05-21'
