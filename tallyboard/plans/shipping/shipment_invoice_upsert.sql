SELECT tracking_no, invoice_date, invoice_no, total, weight, ship_date,
       min(invoice_date) OVER (PARTITION BY tracking_no) AS first_invoice_date
FROM shipment
WHERE tracking_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tracking_no
    ORDER BY invoice_date DESC, invoice_no DESC, total DESC NULLS LAST, weight DESC NULLS LAST,
             ship_date DESC NULLS LAST) = 1
