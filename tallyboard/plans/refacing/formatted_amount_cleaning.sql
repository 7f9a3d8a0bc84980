SELECT export_id, job_id, revenue, coalesce(strict_value, 0) AS strict_amount,
       coalesce(clean_value, 0) AS clean_amount,
       try_cast(trunc(clean_amount) AS BIGINT) AS whole_amount,
       CASE WHEN coalesce(strict_cell, '') = '' THEN 'blank'
            WHEN strict_value IS NOT NULL THEN 'plain'
            WHEN clean_value IS NOT NULL THEN 'formatted'
            ELSE 'unreadable' END AS outcome
FROM refacing_rows
