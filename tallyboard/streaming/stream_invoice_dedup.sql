SELECT invoice_date, count(DISTINCT invoice_no) AS invoices, count(*) AS shipments,
       sum(cost) AS total_cost, sum(pounds) AS total_weight,
       CASE WHEN sum(pounds) > 0 THEN sum(cost) / sum(pounds) END AS cost_per_lb
FROM (SELECT DISTINCT * FROM shipment_lines)
GROUP BY ALL
