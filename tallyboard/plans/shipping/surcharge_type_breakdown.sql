WITH numbered AS (
    SELECT row_number() OVER () AS line_no, date_trunc('month', invoice_date)::DATE AS month_start,
           sum(cost) OVER (PARTITION BY date_trunc('month', invoice_date)) AS billed, surcharges
    FROM shipment_lines
), charges AS (
    SELECT line_no, month_start, billed, c.amount AS charged,
           regexp_replace(c.charge_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS kind
    FROM (SELECT *, unnest(surcharges) AS c FROM numbered)
    WHERE c IS NOT NULL
)
SELECT month_start, lower(coalesce(kind, '')) AS charge_type,
       coalesce(kind, '') ILIKE '%fuel%' AS is_fuel, count(*) AS entries,
       count(DISTINCT line_no) AS shipments,
       coalesce(sum(charged) FILTER (isfinite(charged)), 0) AS amount,
       CASE WHEN max(billed) > 0 THEN 100 * amount / max(billed) END AS cost_share_pct
FROM charges
GROUP BY 1, 2, 3
