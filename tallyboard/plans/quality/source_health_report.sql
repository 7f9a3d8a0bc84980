WITH dated(source_name, row_day) AS (
    SELECT 'customer_payment', date_added::DATE FROM customer_payment
    UNION ALL SELECT 'appointment', date_and_time_starts::DATE FROM appointment
    UNION ALL SELECT 'lead_time_feed', install_date FROM lead_time_feed
    UNION ALL SELECT 'refacing_feed', sold_day FROM refacing_rows
    UNION ALL SELECT 'mfg_sheet', order_day FROM sheet_rows
    UNION ALL SELECT 'shipment', ship_day FROM shipment_lines
)
SELECT s.source_name, count(d.source_name) AS total_rows,
       count(d.source_name) - count(row_day) AS undated_rows,
       count(*) FILTER (row_day > DATE '2026-05-21') AS future_rows,
       count(*) FILTER (row_day BETWEEN DATE '2026-04-21' AND DATE '2026-05-21') AS recent_rows,
       max(row_day) FILTER (row_day <= DATE '2026-05-21') AS newest_day,
       (DATE '2026-05-21' - newest_day)::INT AS lag_days, recent_rows = 0 AS silent
FROM unnest(['customer_payment', 'appointment', 'lead_time_feed', 'refacing_feed', 'mfg_sheet',
             'shipment']) s(source_name)
LEFT JOIN dated d ON d.source_name = s.source_name
GROUP BY s.source_name
