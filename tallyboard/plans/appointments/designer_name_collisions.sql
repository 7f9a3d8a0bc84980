SELECT siteuser_id, designer, count(*) OVER same_name AS people, count(id) AS own_appointments,
       (sum(count(id)) OVER same_name)::BIGINT AS merged_appointments
FROM active_designers
LEFT JOIN design_appointments USING (siteuser_id)
GROUP BY siteuser_id, designer
WINDOW same_name AS (PARTITION BY designer)
QUALIFY people > 1
