WITH per_code AS (
    SELECT code, date_trunc('quarter', sale_date)::DATE AS quarter_start,
           count(DISTINCT franchisee_id) AS locations, count(*) AS jobs,
           sum(amount)::DECIMAL(28, 2) AS sales_total
    FROM sales
    JOIN location_code_lookup USING (franchisee_id)
    GROUP BY ALL
)
SELECT *, 100 * sales_total::DOUBLE
          / nullif(sum(sales_total) OVER (PARTITION BY quarter_start), 0)::DOUBLE AS share_pct
FROM per_code
