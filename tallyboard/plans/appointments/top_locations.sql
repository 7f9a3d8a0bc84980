SELECT franchisee_id, display_name, count(*) AS appointments,
       (row_number() OVER (ORDER BY count(*) DESC, display_name, franchisee_id))::INT
           AS list_position
FROM design_appointments
WHERE start_day BETWEEN DATE '2026-05-21' AND DATE '2026-05-27'
GROUP BY franchisee_id, display_name
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 3 AND list_position <= 8
