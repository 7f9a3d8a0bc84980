SELECT a.id, franchisee_id, display_name, siteuser_id, customer_id, date_added,
       date_and_time_starts::DATE AS start_day
FROM appointment a
JOIN reportable_locations USING (franchisee_id)
WHERE appointment_type_id IN (4, 30) AND cancelled = 'n' AND active = 'y'
