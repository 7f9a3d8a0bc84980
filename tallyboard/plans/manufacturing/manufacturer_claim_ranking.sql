WITH rates AS (
    SELECT date_trunc('month', order_day)::DATE AS month_start, manufacturer,
           sum(claimed)::BIGINT AS claim_items, sum(items)::BIGINT AS total_items,
           100 * sum(claimed) / sum(items) AS claim_pct
    FROM sheet_orders
    WHERE manufacturer <> ''
    GROUP BY ALL
    HAVING sum(items) >= 10
)
SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY claim_pct DESC))::INT AS standing
FROM rates
QUALIFY standing <= 3
