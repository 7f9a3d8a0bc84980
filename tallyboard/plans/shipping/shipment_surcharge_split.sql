SELECT tracking_no, invoice_no, total,
       coalesce(len([c FOR c IN surcharges IF c IS NOT NULL]), 0)::INT AS entries,
       fuel_amount, other_amount, CASE WHEN cost > 0 THEN 100 * other_amount / cost END AS other_pct
FROM shipment_lines
