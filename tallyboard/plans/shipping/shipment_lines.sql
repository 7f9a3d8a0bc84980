SELECT s.*, j.franchisee_id, coalesce(is_pallet, false) AS on_pallet,
       CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d') AND ship_date >= '0001'
            THEN try_cast(ship_date AS DATE) END AS ship_day,
       CASE WHEN isfinite(total) THEN total ELSE 0 END AS cost,
       CASE WHEN isfinite(weight) THEN weight ELSE 0 END AS pounds,
       coalesce(list_sum([c.amount FOR c IN surcharges
                          IF isfinite(c.amount) AND c.charge_type ILIKE '%fuel%']), 0)
                              AS fuel_amount,
       coalesce(list_sum([c.amount FOR c IN surcharges
                          IF isfinite(c.amount)
                              AND coalesce(c.charge_type, '') NOT ILIKE '%fuel%']),
                0) AS other_amount
FROM shipment s
LEFT JOIN job j ON j.id = s.job_id
