WITH totals AS (
    SELECT window_name, coalesce(sum(claimed), 0)::BIGINT AS claim_items,
           coalesce(sum(items), 0)::BIGINT AS total_items
    FROM todays_windows
    LEFT JOIN sheet_orders ON order_day BETWEEN start_date AND end_date
    WHERE window_name IN ('r30_current', 'r30_prior', 'ytd')
    GROUP BY ALL
)
SELECT *, 100 * claim_items / nullif(total_items, 0) AS claim_pct,
       (SELECT min(total_items) < 10 FROM totals WHERE window_name <> 'ytd') AS insufficient
FROM totals
