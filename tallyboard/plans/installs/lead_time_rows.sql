SELECT job_id, install_date, coalesce(flag = 'Y', false) AS flagged,
       CASE WHEN regexp_full_match(cell, '[+-]?\d{1,9}')
           THEN try_cast(cell AS INT) END AS lead_days,
       CASE WHEN coalesce(cell, '') = '' THEN 'blank'
            WHEN lead_days IS NULL THEN 'non_integer'
            WHEN lead_days < 0 THEN 'negative'
            ELSE 'usable' END AS quality
FROM (SELECT job_id, install_date,
             regexp_replace(days_deposit_to_install, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                 AS cell,
             regexp_replace(under_10_weeks, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS flag
      FROM lead_time_feed)
