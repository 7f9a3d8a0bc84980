WITH pointers(child_table, child_column, parent_id, known) AS (
    SELECT 'job', 'franchisee_id', franchisee_id, franchisee_id IN (SELECT id FROM franchisee)
    FROM job
    UNION ALL
    SELECT 'appointment', 'franchisee_id', franchisee_id,
        franchisee_id IN (SELECT id FROM franchisee)
    FROM appointment
    UNION ALL
    SELECT 'appointment', 'siteuser_id', siteuser_id, siteuser_id IN (SELECT id FROM siteuser)
    FROM appointment
    UNION ALL
    SELECT child, 'job_id', job_id, job_id IN (SELECT id FROM job)
    FROM (SELECT 'customer_payment' AS child, job_id FROM customer_payment
          UNION ALL SELECT 'job_line', job_id FROM job_line
          UNION ALL SELECT 'lead_time_feed', job_id FROM lead_time_feed
          UNION ALL SELECT 'mfg_sheet', job_id FROM mfg_sheet
          UNION ALL SELECT 'shipment', job_id FROM shipment)
)
SELECT child_table, child_column, count(p.child_table) AS total_rows,
       count(p.child_table) - count(parent_id) AS null_rows,
       count(parent_id) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT parent_id) FILTER (NOT known) AS orphan_ids
FROM (VALUES ('job', 'franchisee_id'), ('appointment', 'franchisee_id'),
             ('appointment', 'siteuser_id'), ('customer_payment', 'job_id'), ('job_line', 'job_id'),
             ('lead_time_feed', 'job_id'), ('mfg_sheet', 'job_id'), ('shipment', 'job_id')
     ) listed(child_table, child_column)
LEFT JOIN pointers p USING (child_table, child_column)
GROUP BY ALL
