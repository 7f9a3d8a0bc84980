SELECT as_of, window_name, coalesce(as_of + opens, DATE '2026-01-01') AS start_date,
       as_of + closes AS end_date
FROM (FROM calendar_days WHERE as_of BETWEEN '2026-01-01' AND '2026-09-30'),
     (VALUES ('r30_current', -30, 0), ('r30_prior', -60, -30), ('r7_current', -7, 0),
             ('r7_prior', -14, -7), ('next7', 0, 6), ('prev7', -7, -1), ('ytd', NULL, 0)
     ) spans(window_name, opens, closes)
WHERE isodow(as_of) <= 5
