WITH cells AS (
    SELECT *, replace(replace(revenue, ',', ''), '$', '') AS bare,
           regexp_replace(job_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id_cell,
           regexp_replace(revenue, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS strict_cell,
           regexp_replace(bare, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS clean_cell
    FROM refacing_feed
)
SELECT export_id, job_id, revenue, strict_cell,
       coalesce(upper(id_cell) = 'TOTAL', false) AS trailer,
       CASE WHEN regexp_full_match(id_cell, '\d{1,18}')
           THEN try_cast(id_cell AS BIGINT) END AS job_no,
       CASE WHEN regexp_matches(sold_at, '^\d{4}-\d\d-\d\d') AND sold_at >= '0001'
            THEN try_cast(sold_at[:10] AS DATE) END AS sold_day,
       CASE WHEN regexp_full_match(strict_cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(strict_cell AS DOUBLE))
            THEN try_cast(strict_cell AS DOUBLE) END AS strict_value,
       CASE WHEN regexp_full_match(clean_cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(clean_cell AS DOUBLE))
            THEN try_cast(clean_cell AS DOUBLE) END AS clean_value
FROM cells
