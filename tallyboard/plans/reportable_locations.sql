SELECT id AS franchisee_id, display_name
FROM franchisee
WHERE active = 'y' AND exclude_from_reports = 'n' AND id <> 1
  AND display_name NOT LIKE '%Test%' AND display_name NOT LIKE '%Training%'
