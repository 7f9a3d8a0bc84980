SELECT order_no, job_id, nullif(partner, '') AS partner, kind AS order_type, order_day,
       year_inferred, items AS line_items, nullif(note, '') AS notes
FROM sheet_orders
