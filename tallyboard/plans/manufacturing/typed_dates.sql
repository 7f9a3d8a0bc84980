WITH cells AS (
    SELECT raw_cell, regexp_replace(raw_cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS cell
    FROM (SELECT order_date AS raw_cell FROM mfg_sheet UNION SELECT ship_date FROM mfg_sheet)
)
SELECT raw_cell, cell,
       regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') AS has_year,
       regexp_full_match(cell, '\d\d?/\d\d?') AS lacks_year,
       CASE WHEN lacks_year THEN try_strptime(cell || '/2026', '%m/%d/%Y')::DATE END AS this_year,
       CASE WHEN has_year AND cell NOT LIKE '%/0000' THEN try_strptime(cell, '%m/%d/%Y')::DATE
            WHEN this_year > DATE '2026-05-21' THEN (this_year - INTERVAL 1 YEAR)::DATE
            ELSE this_year END AS typed_day
FROM cells
