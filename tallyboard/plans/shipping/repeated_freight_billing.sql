WITH charges AS (
    SELECT tracking_no, count(*) AS loads, min(invoice_date) AS earliest,
           max(invoice_date) AS latest, max(cost) AS charge,
           row_number() OVER (PARTITION BY tracking_no ORDER BY max(cost) DESC) AS place
    FROM shipment_lines
    WHERE tracking_no IS NOT NULL
    GROUP BY tracking_no, invoice_no
)
SELECT tracking_no, count(*) AS billings, sum(loads)::BIGINT AS loaded_rows,
       min(earliest) AS first_invoice_date, max(latest) AS last_invoice_date,
       sum(charge) AS billed_total, sum(charge) FILTER (place > 1) AS excess
FROM charges
GROUP BY ALL
HAVING count(*) > 1
