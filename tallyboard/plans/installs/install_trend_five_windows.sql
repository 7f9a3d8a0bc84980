WITH trend AS (
    SELECT windows_back, end_date - 30 AS start_date, end_date, count(lead_days) AS installs,
           median(lead_days::DOUBLE) AS median_days,
           100 * count(*) FILTER (flagged) / nullif(count(lead_days), 0) AS under_10_weeks_pct
    FROM (SELECT n::INT AS windows_back, DATE '2026-05-21' - 30 * n::INT AS end_date
          FROM range(5) steps(n))
    LEFT JOIN usable_lead_times ON install_date BETWEEN end_date - 30 AND end_date
    GROUP BY ALL
)
SELECT t.*, 100 * (t.median_days - o.median_days) / nullif(o.median_days, 0) AS median_change_pct
FROM trend t
LEFT JOIN trend o ON o.windows_back = t.windows_back + 1
