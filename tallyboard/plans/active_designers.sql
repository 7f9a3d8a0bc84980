SELECT id AS siteuser_id, trim(concat(firstname, ' ', lastname), ' ') AS designer
FROM siteuser
WHERE active = 'y'
