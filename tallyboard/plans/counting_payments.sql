SELECT *
FROM customer_payment
WHERE active = 'y' AND include_flag = 'y' AND job_id IS NOT NULL AND date_added IS NOT NULL
