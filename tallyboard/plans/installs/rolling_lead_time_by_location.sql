SELECT franchisee_id, as_of, count(*) AS installs, median(lead_days::DOUBLE) AS median_days,
       100 * count(*) FILTER (flagged) / count(*) AS under_10_weeks_pct
FROM (FROM calendar_days WHERE as_of BETWEEN '2025-01-01' AND '2026-05-21')
JOIN usable_lead_times ON install_date BETWEEN as_of - 30 AND as_of
JOIN reportable_locations USING (franchisee_id)
GROUP BY ALL
