SELECT as_of, franchisee_id, count(*) AS appointments,
       (row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, display_name, franchisee_id)
       )::INT AS list_position
FROM (FROM calendar_days WHERE as_of BETWEEN '2025-01-01' AND '2026-05-21')
JOIN design_appointments
  ON start_day BETWEEN as_of AND as_of + 6 AND date_added < as_of + TIME '09:30:00'
WHERE isodow(as_of) <= 5
GROUP BY as_of, franchisee_id, display_name
QUALIFY rank() OVER (PARTITION BY as_of ORDER BY count(*) DESC) <= 3 AND list_position <= 8
