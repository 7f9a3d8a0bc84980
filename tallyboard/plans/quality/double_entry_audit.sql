WITH distinct_rows AS (
    SELECT 'customer_payment' AS source_name, copies
    FROM (SELECT * EXCLUDE (id), count(*) AS copies FROM customer_payment GROUP BY ALL)
    UNION ALL SELECT 'appointment', copies
    FROM (SELECT * EXCLUDE (id), count(*) AS copies FROM appointment GROUP BY ALL)
    UNION ALL SELECT 'lead_time_feed', copies
    FROM (SELECT *, count(*) AS copies FROM lead_time_feed GROUP BY ALL)
    UNION ALL SELECT 'refacing_feed', copies
    FROM (SELECT *, count(*) AS copies FROM refacing_feed GROUP BY ALL)
    UNION ALL SELECT 'mfg_sheet', copies
    FROM (SELECT *, count(*) AS copies FROM mfg_sheet GROUP BY ALL)
    UNION ALL SELECT 'shipment', copies
    FROM (SELECT *, count(*) AS copies FROM shipment GROUP BY ALL)
)
SELECT source_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
       total_rows - count(copies) AS surplus_rows, coalesce(max(copies), 0) AS most_copies,
       100 * surplus_rows / nullif(total_rows, 0) AS surplus_pct
FROM (VALUES ('customer_payment'), ('appointment'), ('lead_time_feed'), ('refacing_feed'),
             ('mfg_sheet'), ('shipment')) sources(source_name)
LEFT JOIN distinct_rows USING (source_name)
GROUP BY source_name
