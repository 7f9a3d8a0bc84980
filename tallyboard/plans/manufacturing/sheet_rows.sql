WITH cells AS (
    SELECT order_no, job_id, order_date, ship_date,
           regexp_replace(order_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS kind,
           regexp_replace(manufacturer, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS partner,
           regexp_replace(notes, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS note,
           regexp_replace(line_items_count, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS tally
    FROM mfg_sheet
)
SELECT c.*, o.typed_day AS order_day, o.lacks_year AS year_inferred, s.typed_day AS ship_day,
       CASE WHEN regexp_full_match(tally, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND abs(try_cast(tally AS DOUBLE)) < 1e9
            THEN try_cast(trunc(try_cast(tally AS DOUBLE)) AS BIGINT) ELSE 0 END AS items
FROM cells c
LEFT JOIN typed_dates o ON o.raw_cell = c.order_date
LEFT JOIN typed_dates s ON s.raw_cell = c.ship_date
