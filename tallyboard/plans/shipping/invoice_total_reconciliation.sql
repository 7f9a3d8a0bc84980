SELECT invoice_no, invoice_date, count(*) AS invoice_lines, sum(cost) AS billed_total,
       sum(expected) AS expected_total, count(*) FILTER (cost - expected > 0.005) AS over_lines,
       count(*) FILTER (expected - cost > 0.005) AS under_lines,
       coalesce(sum(cost - expected) FILTER (cost - expected > 0.005), 0) AS overbilled
FROM (SELECT *, CASE WHEN isfinite(base_freight) THEN base_freight ELSE 0 END
                + fuel_amount + other_amount AS expected
      FROM shipment_lines)
GROUP BY ALL
