SELECT r.*, j.franchisee_id, lower(coalesce(partner, '')) AS manufacturer,
       CASE WHEN kind = 'Claim' THEN items ELSE 0 END AS claimed
FROM sheet_rows r
LEFT JOIN job j ON j.id = r.job_id
WHERE kind IN ('Claim', 'Reorder', 'Job') AND order_day IS NOT NULL
