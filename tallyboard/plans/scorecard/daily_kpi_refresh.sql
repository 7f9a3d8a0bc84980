SELECT * FROM scorecard_backfill WHERE as_of = DATE '2026-05-21'
