SELECT * FROM kpi_target
WHERE id IN (SELECT max(id) FROM kpi_target GROUP BY franchisee_id, metric, period_start)
