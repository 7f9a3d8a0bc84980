SELECT window_name, start_date, end_date FROM reporting_windows WHERE as_of = DATE '2026-05-21'
