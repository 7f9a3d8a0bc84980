WITH totals AS (
    SELECT manufacturer, as_of,
           coalesce(sum(claimed) FILTER (as_of - order_day BETWEEN 0 AND 30), 0) AS claims_now,
           coalesce(sum(items) FILTER (as_of - order_day BETWEEN 0 AND 30), 0) AS items_now,
           coalesce(sum(claimed) FILTER (as_of - order_day BETWEEN 30 AND 60), 0) AS claims_before,
           coalesce(sum(items) FILTER (as_of - order_day BETWEEN 30 AND 60), 0) AS items_before
    FROM sheet_orders,
         (FROM calendar_days WHERE as_of <= '2026-05-20' AND dayname(as_of) = 'Wednesday')
    GROUP BY ALL
)
SELECT manufacturer, as_of, claims_now::BIGINT AS claim_items, items_now::BIGINT AS total_items,
       100 * claims_now / nullif(items_now, 0) AS claim_pct,
       100 * claims_before / nullif(items_before, 0) AS prior_claim_pct,
       items_now < 10 OR items_before < 10 AS insufficient
FROM totals
