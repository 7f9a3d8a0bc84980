SELECT job_id, franchisee_id, sale_date,
       (SELECT count(*) FROM mfg_sheet m WHERE m.job_id = s.job_id) AS factory_orders,
       (SELECT count(*) FROM sheet_rows m WHERE m.job_id = s.job_id AND kind = 'Claim') AS claims,
       (SELECT count(*) FROM shipment l WHERE l.job_id = s.job_id) AS shipments,
       (SELECT coalesce(sum(cost), 0) FROM shipment_lines l WHERE l.job_id = s.job_id)
           AS freight_cost,
       (SELECT min(ship_day) FROM shipment_lines l WHERE l.job_id = s.job_id) AS first_ship,
       (SELECT min(install_date) FROM lead_time_feed f WHERE f.job_id = s.job_id) AS first_install
FROM sales s
