-- The value of each KPI in each window that holds rows, per location and for the network.
WITH sold AS (
    SELECT as_of, window_name, franchisee_id, grouping(franchisee_id) = 1 AS network,
           sum(amount)::DOUBLE AS system_sales
    FROM reporting_windows
    JOIN sales ON sale_date BETWEEN start_date AND end_date
    WHERE window_name IN ('r30_current', 'r30_prior', 'ytd')
    GROUP BY as_of, window_name, ROLLUP (franchisee_id)
), booked AS (
    SELECT as_of, window_name, franchisee_id, grouping(franchisee_id) = 1 AS network,
           count(*)::DOUBLE AS appointments
    FROM reporting_windows
    JOIN design_appointments ON start_day BETWEEN start_date AND end_date
    WHERE window_name IN ('next7', 'prev7')
    GROUP BY as_of, window_name, ROLLUP (franchisee_id)
), refaced AS (
    SELECT as_of, window_name, franchisee_id, grouping(franchisee_id) = 1 AS network,
           sum(strict_value) AS refacing_revenue, count(*)::DOUBLE AS refacing_jobs
    FROM reporting_windows
    JOIN refacing_rows ON sold_day BETWEEN start_date AND end_date AND NOT trailer
    LEFT JOIN job ON id = job_no
    WHERE window_name IN ('r7_current', 'r7_prior', 'ytd')
    GROUP BY as_of, window_name, ROLLUP (franchisee_id)
), installed AS (
    SELECT as_of, window_name, franchisee_id, grouping(franchisee_id) = 1 AS network,
           median(lead_days::DOUBLE) AS median_days,
           100 * count(*) FILTER (flagged) / count(*) AS under_10_weeks_pct
    FROM reporting_windows
    JOIN usable_lead_times ON install_date BETWEEN start_date AND end_date
    WHERE window_name IN ('r30_current', 'r30_prior')
    GROUP BY as_of, window_name, ROLLUP (franchisee_id)
), made AS (
    SELECT as_of, window_name, franchisee_id, grouping(franchisee_id) = 1 AS network,
           100 * sum(claimed) / nullif(sum(items), 0) AS claim_pct, sum(items) AS line_items
    FROM reporting_windows,
         (SELECT *, CASE WHEN year_inferred
             THEN make_date(2026, month(order_day), day(order_day)) END
                    AS this_year
          FROM sheet_orders)
    WHERE window_name IN ('r30_current', 'r30_prior', 'ytd')
      AND CASE WHEN this_year > as_of THEN (this_year - INTERVAL 1 YEAR)::DATE
               ELSE coalesce(this_year, order_day) END BETWEEN start_date AND end_date
    GROUP BY as_of, window_name, ROLLUP (franchisee_id)
), shipped AS (
    SELECT as_of, window_name, franchisee_id, grouping(franchisee_id) = 1 AS network,
           CASE WHEN sum(pounds) > 0 THEN sum(cost) / sum(pounds) END AS cost_per_lb,
           100 * count(*) FILTER (on_pallet) / count(*) AS pallet_pct,
           CASE WHEN sum(cost) > 0 THEN 100 * sum(other_amount) / sum(cost) END AS surcharge_pct
    FROM kpi_window_calendar
    JOIN shipment_lines ON ship_day BETWEEN start_date AND end_date
    WHERE window_name IN ('r14_current', 'r14_prior')
    GROUP BY as_of, window_name, ROLLUP (franchisee_id)
), stacked AS (
    FROM sold UNION ALL BY NAME FROM booked UNION ALL BY NAME FROM refaced
    UNION ALL BY NAME FROM installed UNION ALL BY NAME FROM made UNION ALL BY NAME FROM shipped
)
SELECT as_of, franchisee_id, network, kpi,
       max(reading) FILTER (window_name LIKE '%current' OR window_name = 'next7')
           AS current_reading,
       max(reading) FILTER (window_name LIKE '%prior' OR window_name = 'prev7') AS prior_reading,
       max(reading) FILTER (window_name = 'ytd') AS ytd_reading,
       count(*) FILTER (window_name <> 'ytd' AND line_items >= 10) = 2 AS enough_items
FROM stacked UNPIVOT (reading FOR kpi IN (
    system_sales, appointments, refacing_revenue, refacing_jobs, median_days, under_10_weeks_pct,
    claim_pct, cost_per_lb, pallet_pct, surcharge_pct))
GROUP BY ALL
