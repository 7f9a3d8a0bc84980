WITH calendar AS (
    SELECT as_of, if(month(as_of) <= 6, DATE '2025-01-01', DATE '2025-07-01') AS opens,
           if(month(as_of) <= 6, DATE '2025-06-30', DATE '2025-12-31') AS closes
    FROM (FROM calendar_days WHERE as_of BETWEEN '2025-01-01' AND '2025-12-31')
), per_location AS (
    SELECT as_of, coalesce(sum(amount), 0) AS actual,
           coalesce(sum(amount) FILTER (sale_date <= as_of), 0)::DOUBLE / (as_of - opens + 1)
               * (closes - opens + 1) AS pace
    FROM calendar
    LEFT JOIN sales ON sale_date BETWEEN opens AND closes
    GROUP BY as_of, opens, closes, franchisee_id
)
SELECT as_of, sum(actual)::DECIMAL(28, 2) AS network_actual, sum(pace) AS network_pace,
       CASE WHEN sum(actual) > 0 THEN 100 * sum(abs(pace - actual)) / sum(actual)::DOUBLE END
           AS location_error_pct
FROM per_location
GROUP BY as_of
