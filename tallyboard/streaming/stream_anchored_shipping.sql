WITH anchors AS (
    SELECT franchisee_id, max(ship_day) AS anchor_date
    FROM shipment_lines
    WHERE ship_day BETWEEN DATE '2026-02-20' AND DATE '2026-05-21'
    GROUP BY ALL
)
SELECT franchisee_id, anchor_date, count(*) AS shipments,
       CASE WHEN sum(pounds) > 0 THEN sum(cost) / sum(pounds) END AS cost_per_lb,
       100 * count(*) FILTER (on_pallet) / count(*) AS pallet_pct
FROM anchors
JOIN shipment_lines USING (franchisee_id)
WHERE ship_day BETWEEN anchor_date - 14 AND anchor_date
GROUP BY ALL
