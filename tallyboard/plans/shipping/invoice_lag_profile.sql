SELECT date_trunc('month', ship_day)::DATE AS month_start, count(*) AS shipments,
       median(waited::DOUBLE) AS median_lag, max(waited)::INT AS max_lag,
       100 * count(*) FILTER (waited <= 14) / count(*) AS within_14_pct,
       100 * count(*) FILTER (waited <= 28) / count(*) AS within_28_pct
FROM (SELECT tracking_no, ship_day, min(invoice_date - ship_day) AS waited
      FROM shipment_lines
      WHERE tracking_no IS NOT NULL AND ship_day <= invoice_date
      GROUP BY ALL)
GROUP BY ALL
