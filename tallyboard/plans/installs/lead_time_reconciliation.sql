WITH compared AS (
    SELECT job_id, install_date,
           (SELECT min(date_added)::DATE FROM counting_payments p WHERE p.job_id = r.job_id)
               AS deposit_date,
           lead_days AS reported_days, flagged
    FROM usable_lead_times r
    WHERE job_id IS NOT NULL AND install_date IS NOT NULL
)
SELECT * EXCLUDE (flagged), (install_date - deposit_date)::INT AS derived_days,
       CASE WHEN deposit_date IS NULL THEN 'no_deposit'
            WHEN derived_days < 0 THEN 'install_first'
            WHEN derived_days <> reported_days THEN 'days_differ'
            WHEN (derived_days < 70) <> flagged THEN 'flag_differs' END AS finding
FROM compared
WHERE finding IS NOT NULL
