SELECT job_id, coalesce(doors + drawers, 0) AS fronts, coalesce(listed, 0) AS feed_rows,
       CASE WHEN fronts >= 5 AND feed_rows = 0 THEN 'not_listed'
            WHEN fronts < 5 AND feed_rows > 0 THEN 'not_qualifying'
            WHEN fronts >= 5 AND feed_rows > 1 THEN 'listed_repeatedly' END AS finding
FROM fronts_per_job
FULL JOIN (SELECT job_no AS job_id, count(*) AS listed
           FROM refacing_rows WHERE job_no IS NOT NULL GROUP BY job_no) USING (job_id)
WHERE finding IS NOT NULL
