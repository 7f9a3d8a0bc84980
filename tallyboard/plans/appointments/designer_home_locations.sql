WITH postings AS (
    SELECT designer, siteuser_id, franchisee_id, display_name, count(*) AS held
    FROM design_appointments
    JOIN active_designers USING (siteuser_id)
    GROUP BY ALL
)
SELECT designer, sum(held)::BIGINT AS appointments, count(DISTINCT siteuser_id) AS people,
       count(DISTINCT franchisee_id) AS locations,
       first(franchisee_id ORDER BY held DESC, display_name, franchisee_id) AS home_franchisee_id,
       max(held) AS home_appointments
FROM postings
GROUP BY designer
