WITH postings AS (
    SELECT franchisee_id, date_trunc('month', booked_on)::DATE AS month_start, amount,
           lower(regexp_replace(coalesce(category, ''),
               '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS category
    FROM pnl_line
    JOIN reportable_locations USING (franchisee_id)
), months AS (
    SELECT franchisee_id, month_start,
           coalesce(sum(amount) FILTER (category = 'revenue'), 0)::DECIMAL(28, 2) AS revenue,
           coalesce(sum(amount) FILTER (
               category NOT IN ('interest', 'tax', 'depreciation', 'amortization')
           ), 0)::DECIMAL(28, 2) AS ebitda
    FROM postings
    SEMI JOIN (FROM pnl_close WHERE closed_on <= DATE '2026-05-21')
        USING (franchisee_id, month_start)
    GROUP BY GROUPING SETS ((franchisee_id, month_start), (month_start))
)
SELECT *, CASE WHEN revenue > 0 THEN 10000 * ebitda / (100 * revenue) END AS margin_pct,
       CASE WHEN sum(revenue) OVER so_far > 0
            THEN 10000 * sum(ebitda) OVER so_far / (100 * sum(revenue) OVER so_far)
       END AS ytd_margin_pct
FROM months
WINDOW so_far AS (
    PARTITION BY franchisee_id, year(month_start), month(month_start) > 6 ORDER BY month_start
)
