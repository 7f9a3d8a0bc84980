WITH postings AS (
    SELECT designer, siteuser_id, franchisee_id, display_name, code, count(*) AS held
    FROM design_appointments
    JOIN active_designers USING (siteuser_id)
    JOIN location_code_lookup USING (franchisee_id)
    WHERE start_day BETWEEN DATE '2026-05-21' AND DATE '2026-05-27'
    GROUP BY ALL
)
SELECT designer, sum(held)::BIGINT AS appointments,
       (row_number() OVER (ORDER BY sum(held) DESC, designer))::INT AS list_position,
       first(display_name ORDER BY held DESC, display_name) AS home_location,
       first(code ORDER BY held DESC, display_name) AS home_code
FROM postings
GROUP BY designer
QUALIFY rank() OVER (ORDER BY sum(held) DESC) <= 3
