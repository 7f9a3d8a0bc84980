SELECT CASE WHEN coalesce(cell, '') = '' THEN 'blank'
            WHEN has_year AND typed_day IS NOT NULL THEN 'full'
            WHEN typed_day = this_year THEN 'this_year'
            WHEN typed_day IS NOT NULL THEN 'last_year'
            WHEN has_year OR lacks_year THEN 'impossible'
            ELSE 'other_form' END AS outcome,
       count(*) AS sheet_rows, min(typed_day) AS first_day, max(typed_day) AS last_day
FROM mfg_sheet
LEFT JOIN typed_dates ON raw_cell = order_date
GROUP BY ALL
