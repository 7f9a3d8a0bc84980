WITH anchors AS (
    SELECT as_of, coalesce(max(ship_day), as_of) AS anchor_date
    FROM (FROM calendar_days WHERE as_of BETWEEN '2025-01-01' AND '2026-05-21')
    LEFT JOIN shipment_lines ON ship_day BETWEEN as_of - 90 AND as_of AND invoice_date <= as_of
    WHERE isodow(as_of) <= 5
    GROUP BY as_of
)
SELECT as_of, anchor_date, count(ship_day) AS shipments,
       CASE WHEN sum(pounds) > 0 THEN sum(cost) / sum(pounds) END AS cost_per_lb,
       100 * count(*) FILTER (on_pallet) / nullif(count(ship_day), 0) AS pallet_pct,
       CASE WHEN sum(cost) > 0 THEN 100 * sum(other_amount) / sum(cost) END AS surcharge_pct
FROM anchors
LEFT JOIN shipment_lines
    ON ship_day BETWEEN anchor_date - 14 AND anchor_date AND invoice_date <= as_of
GROUP BY as_of, anchor_date
