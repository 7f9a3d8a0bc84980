WITH RECURSIVE worked_at AS (
    SELECT DISTINCT siteuser_id, franchisee_id
    FROM design_appointments
    JOIN active_designers USING (siteuser_id)
), links AS (
    SELECT DISTINCT a.franchisee_id AS here, b.franchisee_id AS there
    FROM worked_at a
    JOIN worked_at b USING (siteuser_id)
), reach(franchisee_id, reached) AS (
    SELECT franchisee_id, franchisee_id FROM reportable_locations
    UNION
    SELECT franchisee_id, there FROM reach JOIN links ON here = reached
)
SELECT r.franchisee_id, min(reached) AS market_id, count(DISTINCT reached) AS market_locations,
       count(DISTINCT siteuser_id) AS market_designers
FROM reach r
LEFT JOIN worked_at w ON w.franchisee_id = r.reached
GROUP BY ALL
