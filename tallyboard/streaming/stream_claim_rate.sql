SELECT date_trunc('week', order_day)::DATE AS week_start, sum(claimed)::BIGINT AS claim_items,
       sum(items)::BIGINT AS total_items, 100 * sum(claimed) / nullif(sum(items), 0) AS claim_pct
FROM sheet_orders
GROUP BY ALL
